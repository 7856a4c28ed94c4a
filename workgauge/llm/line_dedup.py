"""Delete repeated runs of lines, keeping the first copy of each.

Every document is a sequence of line ids.  Prefix doubling names the run of 1,
2, 4, ... lines that starts at each line until the names cover ``min_lines``
lines; equal names are one interval of the corpus' suffix array, whose members
have at least so many lines in common.  In every interval the earliest member
stays and the lines of the others go.  Longer repeated runs are unions of such
intervals' runs, so what is deleted are maximal runs.  A long line is a passage
of its own: it is named alone, too, and needs no repeated neighbour.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.llm.tables import table
from workgauge.operators.common import hot_keys, salted_lookup_join
from workgauge.session import materialize

# Where no spaces are written, two Chinese or Japanese characters or four of the scripts from Thai to Khmer are about one word.
HAN_KANA = r"\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
THAI_KHMER = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
WORD = re.compile(rf"[{HAN_KANA}]{{2}}|[{THAI_KHMER}]{{4}}|[^\s{HAN_KANA}{THAI_KHMER}]+")


# Fewest words that make repeated lines a copied passage.
MIN_WORDS = 10


def run_names(lines: Column, min_lines: int) -> list:
    """Steps that turn an array of line ids into names of the ``min_lines`` lines from each line on."""
    later = lambda x, n: F.slice(x, n + 1, F.size(x))
    pair = lambda x, y: F.zip_with(x, y, lambda a, b: F.xxhash64(a, b))
    steps, size = [], 1
    while size < min_lines:
        # The last step lets the two halves overlap.
        shift = min(size, min_lines - size)
        steps.append(lambda x, shift=shift: pair(x, later(x, shift)))
        size += shift
    return steps


def stretches(numbers: list[int]) -> list[list[int]]:
    """Ascending numbers cut wherever one is missing."""
    cuts = [i for i in range(1, len(numbers)) if numbers[i] != numbers[i - 1] + 1]
    return [numbers[a:b] for a, b in zip([0, *cuts], [*cuts, len(numbers)], strict=True)]


def drop_repeated_runs(docs: DataFrame, min_lines: int = 2, id_col: str = "doc_id", text_col: str = "text",
                       count_col: str = "lines_removed", long_words: int = 50, min_words: int = 0,
                       most_removed: float = 1.0) -> DataFrame:
    """``docs`` with repeated runs cut out of the text, and the number of lines cut in ``count_col``.

    A run is ``min_lines`` or more lines in a row that also stand, in the same
    order, at an earlier place: in a document with a smaller id, or further up
    in the same one.  A single line of ``long_words`` or more words is a run, too.
    Lines are compared exactly; empty lines count as lines.

    Runs that touch or overlap form a stretch, which goes only if it holds
    ``min_words`` words: closing brackets and the blank lines between paragraphs
    repeat everywhere and are no copies.  A document that would lose more than
    the share ``most_removed`` of its characters, but not all its words, is a
    near copy as a whole and keeps its lines, so that it can still be compared
    as one.

    Null text stays null.  Documents without an id come before all others.  Rows
    that repeat another row's id and text are the same document and lose the
    same lines.  All other columns are returned as they are; an existing column
    named ``count_col`` is replaced.
    """
    text = F.col(text_col).cast("string")
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != count_col)).alias("row"),
                      F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("hash"))
    run = lambda line, lines, name: F.struct(line.alias("line"), F.lit(lines).alias("lines"), name.alias("name"))
    # So many words take at least so many bytes; the words are counted only where such a line is repeated.
    may_be_long = lambda x: F.octet_length(x) >= 2 * long_words - 1
    lines = F.split("text", "\n")
    alone = F.filter(F.transform(lines, lambda x, i: F.when(may_be_long(x), run(i, 1, F.xxhash64(x)))), lambda x: x.isNotNull())
    names = own.filter("text is not null").select(
        "id", "hash", F.transform(lines, lambda x: F.xxhash64(x)).alias("names"), alone.alias("alone"))
    names = names.withColumn("runs", F.greatest(F.size("names") - (min_lines - 1), F.lit(0)))
    for step in run_names(F.col("names"), min_lines):
        names = names.withColumn("names", step(F.col("names")))
    found = F.transform(F.slice("names", 1, F.col("runs")), lambda x, i: run(i, min_lines, x))
    runs = names.select("id", "hash", F.inline(F.concat(found, "alone") if min_lines > 1 else found))
    place = F.struct(F.col("id").isNotNull().alias("named"), "id", "hash", "line")
    first = materialize(runs.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1"))
    # Places of a very common run are dealt over several tasks.
    paired = salted_lookup_join(runs, first.select("name", "first"), "name", hot_keys(first, "name"), F.xxhash64("id", "hash", "line"))
    copies = (paired.filter(~place.eqNullSafe(F.col("first")))
              .groupBy("id", "hash").agg(F.collect_set(F.struct("line", "lines")).alias("starts"))
              .select(F.col("id").alias("copy_id"), F.col("hash").alias("copy_hash"), "starts"))

    @F.arrow_udf("struct<text: string, removed: int>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, at in zip(texts.to_pylist(), starts.to_pylist(), strict=True):
            if text is None or not at:
                out.append({"text": text, "removed": 0})
                continue
            lines = text.split("\n")
            gone = {i for x in at if x["lines"] == min_lines or len(WORD.findall(lines[x["line"]])) >= long_words
                    for i in range(x["line"], x["line"] + x["lines"])}
            for stretch in stretches(sorted(gone)) if min_words else ():
                if sum(len(WORD.findall(lines[i])) for i in stretch) < min_words:
                    gone.difference_update(stretch)
            left = "\n".join(x for i, x in enumerate(lines) if i not in gone)
            if len(left) < (1 - most_removed) * len(text) and left.strip():
                left, gone = text, set()
            out.append({"text": left, "removed": len(gone)})
        return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.int32())]))

    matched = own.join(copies, (F.col("hash") == F.col("copy_hash")) & F.col("id").eqNullSafe(F.col("copy_id")), "left")
    done = matched.select("row", cut.asNondeterministic()("text", "starts").alias("cut"))
    return done.select(*(F.col("cut.text").alias(c) if c == text_col else F.col(f"row.`{c}`")
                         for c in docs.columns if c != count_col), F.col("cut.removed").alias(count_col))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs and long lines in ``documents``, where they hold ten words or more.

    Per document: its lines, the lines deleted and the SHA-256 of what is kept.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    before = docs.withColumn("n_lines", F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)))
    return drop_repeated_runs(before, min_words=MIN_WORDS).select("doc_id", "n_lines", "lines_removed", F.sha2("text", 256).alias("kept_sha256"))
