"""Phrases against a count of everything."""

import random
import re
from collections import Counter

from equity_panel.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, n string"


def brute_force(rows, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang in total:
        found = {p[1:]: a for p, a in counts.items() if p[0] == lang and len(p) > 2 and a >= 10}
        rows = []
        for p, a in found.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and p in zip(*[q[i:] for i in range(len(p))]) for q, b in found.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (l * r), k, l, r) for k in range(1, len(p))
                                        for l, r in [(counts[lang, *p[:k]], counts[lang, *p[k:]])])
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_equals_a_count_of_everything(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["Ab", "ab", "c", "É", "é", "new york", "stock exchange", "d", "e.", "f,", "g\n", "h\t", "i\x0b", "\xa0", "日本", "j\x1f"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 30, 200]))) for _ in range(150)]
    rows = [(t, [None, "en", "de"][i % 3]) for i, t in enumerate([*texts, None, "", " . ", "same words here " * 3000, *["a copied text"] * 12])]
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 300)
    monkeypatch.setattr(phrases, "HELD", 5000)
    documents = spark.createDataFrame([(i, t, lang, "x", "y") for i, (t, lang) in enumerate(rows)], DOCS).repartition(7)
    found = sorted(tuple(r) for r in phrases.mine_phrases(documents, top=40).collect())
    assert found == brute_force(rows, 40)
    assert any(len(r[2].split(" ")) == 3 for r in found)


def test_scores_of_very_frequent_phrases_are_exact(spark, monkeypatch):
    a, left, right = 10**13 + 7, 10**13 + 9, 10**14 + 1
    counts = spark.createDataFrame([("en", None, 0, 10**15), ("en", "p", 1, left), ("en", "q", 1, right), ("en", "p q", 2, a)],
                                   "lang string, phrase string, words int, n long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: counts)
    row = phrases.mine_phrases(spark.createDataFrame([], DOCS)).first()
    assert (row.score, row.a) == (10**6 * a * a // (left * right), a)


def test_no_rows(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCS)).count() == 0
