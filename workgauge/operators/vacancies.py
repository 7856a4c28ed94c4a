"""Telling vacancies apart from the postings that advertise them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import collapse_space
from ..session import materialize
from .common import hot_keys, salted_lookup_join


def connected(edges: DataFrame) -> DataFrame:
    """``node, group`` for every node of the edges ``a, b``; a group is named by one of its nodes.

    Each round joins every node to its smallest neighbour and keeps the edges
    between the nodes that remain, so the graph shrinks by a constant share if
    node names are in random order, such as hashes.  Neighbours are never
    gathered, and the edges of a node with very many are dealt over several tasks.
    """
    edges = materialize(edges.filter("a <> b").distinct())
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("group", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        steps = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"), F.count("*").alias("n"))
                            .select("node", F.least("node", "low").alias("next"), "n"))
        hot = hot_keys(steps, "node")

        def follow(rows: DataFrame, column: str, other: str, how: str = "inner") -> DataFrame:
            step = steps.select(F.col("node").alias(column), "next")
            moved = salted_lookup_join(rows, step, column, hot, F.xxhash64(other), how)
            return moved.select(other, F.coalesce("next", column).alias(column))

        labels = materialize(follow(labels, "group", "node", "left"))
        edges = materialize(follow(follow(edges, "a", "b"), "b", "a").filter("a <> b").select("a", "b").distinct())
    return labels


def link_vacancies(adverts: DataFrame) -> DataFrame:
    """One row per posting with the vacancy it belongs to, and that vacancy's postings and job ids.

    Postings are linked by an equal job id, or by an equal text at an equal
    location; chains of links count.  Case and spacing of a text don't matter.
    A missing or blank text, or a missing location, links nothing.  Job ids and
    texts are the nodes of the graph, so it has one edge for any number of
    postings that repeat both.  A vacancy is named by its smallest posting id.
    """
    text = F.trim(collapse_space(F.lower("full_text")))
    # The text has no line break left, so this pair can't be read in two ways.
    place = F.when(text != "", F.unhex(F.sha2(F.concat(text, F.lit("\n"), F.col("location_name")), 256)))
    job = F.unhex(F.sha2(F.coalesce(F.concat(F.lit("job "), "job_id"), F.concat(F.lit("posting "), "posting_id")), 256))
    postings = materialize(adverts.select("posting_id", job.alias("job"), place.alias("place")).dropDuplicates(["posting_id"]))
    groups = connected(postings.filter("place is not null").select(F.col("job").alias("a"), F.col("place").alias("b")))
    jobs = postings.groupBy("job").agg(F.min("posting_id").alias("first"), F.count("*").alias("n"))
    jobs = materialize(jobs.join(groups, F.col("job") == F.col("node"), "left")
                       .select("job", "first", "n", F.coalesce("group", "job").alias("vacancy")))
    vacancies = jobs.groupBy("vacancy").agg(F.min("first").alias("vacancy_id"), F.sum("n").alias("postings"),
                                            F.count("*").alias("job_ids"))
    of_job = jobs.join(vacancies, "vacancy").select("job", "vacancy_id", "postings", "job_ids")
    linked = salted_lookup_join(postings.select("posting_id", "job"), of_job, "job", hot_keys(jobs, "job"), F.xxhash64("posting_id"))
    return linked.select("posting_id", "vacancy_id", "postings", "job_ids")
