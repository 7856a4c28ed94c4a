"""Plain-Python statements of the chunker and the scorer, used as brute-force checks."""

import math
import unicodedata

STOP = {"and", "the", "of", "to", "a", "in", "is", "for", "with"}
# Characters with the Unicode White_Space property.
WHITE_SPACE = {chr(c) for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]}


def _kind(ch: str) -> str:
    cat = unicodedata.category(ch)
    if cat.startswith("L") or cat == "Nd":
        return "word"
    if ch in WHITE_SPACE:
        return "space"
    return "cut"


def phrases(text, mode: str = "digits", max_chars: int = 100) -> list[str]:
    """The rule-based chunker stated character by character."""
    runs, current, word = [], [], []

    def end_word():
        if word:
            w = "".join(word)
            word.clear()
            if w in STOP:
                end_run()
            else:
                current.append(w)

    def end_run():
        if current:
            runs.append(list(current))
            current.clear()

    for ch in (text or "").lower():
        kind = _kind(ch)
        if kind == "word":
            word.append(ch)
        elif kind == "space":
            end_word()
        else:
            end_word()
            end_run()
    end_word()
    end_run()
    out = []
    for words in runs:
        joined = " ".join(words)
        if mode == "digits":
            cleaned = "".join(c for c in joined if unicodedata.category(c) != "Nd")
            cleaned = " ".join(cleaned.split(" "))
            cleaned = " ".join(p for p in cleaned.split(" ") if p)
        else:
            cleaned = joined[:max_chars].strip(" ")
        if cleaned:
            out.append(cleaned)
    return out


def cosine(a, b):
    na = math.sqrt(sum(x * x for x in a))
    nb = math.sqrt(sum(x * x for x in b))
    if na == 0 or nb == 0:
        return None
    return sum(x * y for x, y in zip(a, b)) / (na * nb)


def score(phrase: str, table: dict, target: str = "data"):
    """Mean vector of the matched words of a phrase, compared with the target vector."""
    t = table.get(target)
    if t is None:
        return None
    vecs = [table[w] for w in phrase.split(" ") if table.get(w) is not None and len(table[w]) == len(t)]
    if not vecs:
        return None
    mean = [sum(c) / len(vecs) for c in zip(*vecs)]
    return cosine(mean, t)
