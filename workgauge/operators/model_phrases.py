"""Noun-phrase extraction with a supplied trained language model.

The model runs in Python workers through ``mapInPandas``: each worker loads it
once and feeds it Arrow batches of texts.  The loader is any zero-argument
callable returning ``model(texts) -> list[list[str]]`` (the noun chunks of each
text, in order).  Cleaning matches the rule-based route: lower-case, delete
decimal digits, join words by single spaces, drop empty phrases.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame

_MODELS: dict = {}
_DIGITS = re.compile(r"\d")
_SPACE = re.compile(r"\s+")

OUTPUT_SCHEMA = "job_id string, soc_2020 string, year int, month int, pos int, phrase string"


def _model(loader):
    key = id(loader)
    if key not in _MODELS:
        _MODELS[key] = loader()
    return _MODELS[key]


def clean_chunk(chunk: str) -> str:
    return _SPACE.sub(" ", _DIGITS.sub("", chunk.lower())).strip()


def extract_phrases_model(adverts: DataFrame, loader, batch_size: int = 50) -> DataFrame:
    """One row per cleaned noun chunk found by the model, numbered per advert row."""

    def run(batches):
        model = _model(loader)
        for pdf in batches:
            rows = []
            texts = pdf["full_text"].fillna("").tolist()
            for start in range(0, len(texts), batch_size):
                chunks = model(texts[start:start + batch_size])
                for offset, found in enumerate(chunks):
                    i = start + offset
                    kept = [c for c in (clean_chunk(x) for x in found) if c]
                    for pos, phrase in enumerate(kept):
                        rows.append((pdf["job_id"].iat[i], pdf["soc_2020"].iat[i], int(pdf["year"].iat[i]),
                                     int(pdf["month"].iat[i]), pos, phrase))
            yield pd.DataFrame(rows, columns=["job_id", "soc_2020", "year", "month", "pos", "phrase"])

    src = adverts.select("job_id", "soc_2020", "year", "month", "full_text")
    return src.mapInPandas(run, OUTPUT_SCHEMA)
