"""Source divergence against a plain count. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetlake.llm import divergence


def plain_divergence(rows, least, top):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for text, lang, source in rows]
    small = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    docs = [(lang, source, [t.translate(small) for t in terms]) for lang, source, terms in docs]
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in docs:
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
    result = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        names = {source for code, source in counts if code == lang}
        whole = sum((counts[lang, source] for source in names), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // total for t in kept}

        by_source, q = {s: shares(counts[lang, s]) for s in names}, shares(whole)
        for s, p in by_source.items():
            pairs = [(-sum(abs(p[t] - by_source[o][t]) for t in kept), o.encode()) for o in names - {s}]
            terms = [(q[t] - p[t], t.encode()) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:top])):
                result += [
                    (lang, s, part, item.decode(), -value, rank)
                    for rank, (value, item) in enumerate(sorted(items), 1)
                ]
    return sorted(result)


def found(spark, rows, least, top):
    docs = spark.createDataFrame(
        [(*row, 1, 2, "x") for row in rows],
        "text string, lang string, source string, value int, rank int, term string",
    )
    return sorted(tuple(r) for r in divergence.source_divergence(docs, least, top).collect())


@pytest.mark.parametrize("shard", [1 << 15, 40])
def test_equals_plain_count(spark, monkeypatch, shard):
    monkeypatch.setattr(divergence, "SHARD_CELLS", shard)
    draw = random.Random(3)
    words = ["The", "the", "Élan", "élan", "ÉLAN", "x1y", "a_b", "don't", "\U0001f600", "z z", "\x00", "Ωmega"]
    rows = [
        (
            draw.choice(["", " "]).join(draw.choice(words) + draw.choice(" .\n-") for _ in range(draw.randrange(30))),
            draw.choice(["en", "pt", None, ""]),
            draw.choice(["web", "book", "\U0001f600", "￿", None]),
        )
        for _ in range(150)
    ]
    rows += [(None, "en", "mute"), ("", "en", "mute"), ("one", "xx", "a"), ("two", "xx", "b"), ("the " * 9999, "en", "long")]
    rows += rows[:20]
    assert found(spark, rows, 5, 4) == plain_divergence(rows, 5, 4)


def test_no_documents(spark):
    assert found(spark, [], 5, 4) == []
