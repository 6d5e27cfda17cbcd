"""Text operators on small tables made up for the tests, against plain Python."""

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from equity_panel.llm import (decontamination, lattice, lines, mixing, preferences, quality, ranking, similar_sets,
                              site_trees, suffixes)

DOCS = "doc_id long, text string, lang string, source string, _keys string, size string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, nulls, blanks and very short and long texts."""
    rng = random.Random(5)
    base, passage = words(rng, 120), words(rng, 60)
    near = [re.sub(r"^\S+", f"new{i}", base) for i in range(4)]
    return [None, "", " \n\t", "one", "one two", base, base, *near, words(rng, 40) + " " + passage, passage + " " + words(rng, 30),
            words(rng, 5000), *[words(rng, 80) for _ in range(8)]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, [None, "en"][i % 2], [None, "a", "b"][i % 3], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_reaches_its_targets(documents, nothing, texts):
    rows = mixing.mixed_documents(documents, block_words=64).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == [(i, len(tokens(t))) for i, t in enumerate(texts)]
    assert all(r.taken <= 3 * r.size for r in rows)
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target)
    assert mixing.mixed_documents(nothing).count() == 0


def test_quality_counts(documents, nothing, texts):
    for r in quality.judge_documents(documents).collect():
        w = tokens(texts[r.doc_id])
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + j for i, x in enumerate(zip(w, w[1:], w[2:])) if seen[x] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.size == "y" and not (r.base_failed and r.kept)
    assert quality.judge_documents(nothing).count() == 0


def test_lines_on_many_pages_of_a_site_go(spark, nothing):
    rows = [(i, f"menu\nown {i}", "en", "a" if i < 20 else None, "x", "y") for i in range(22)] + [(99, None, None, "a", "x", "y")]
    found = {r.doc_id: r for r in lines.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[3].text == "own 3" and found[3]["_keys"] == "x"
    assert found[21].text == "menu\nown 21" and found[99].text is None
    assert lines.drop_boilerplate(nothing).count() == 0


def test_copies_of_an_article_keep_its_lines(spark):
    rng = random.Random(7)
    article = [words(rng, 20) for _ in range(6)]
    pages = []
    for i in range(300):
        body = list(article) if i % 3 == 0 else [words(rng, 20) for _ in range(3)]
        if i % 6 == 0:  # a near copy: one word of one line is another
            changed = body[i // 6 % 6].split()
            changed[rng.randrange(20)] = f"new{i}"
            body[i // 6 % 6] = " ".join(changed)
        pages.append("\n".join(body))
    rows = [(i, "menu\n" + t, "en", "a", "x", "y") for i, t in enumerate(pages)]
    found = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == dict(enumerate(pages))


@pytest.mark.parametrize("own_words", [3, 15, 60])
def test_menus_go_from_pages_with_little_else(spark, own_words):
    rng = random.Random(8)
    menu = [words(rng, 12) for _ in range(10)]
    own = [words(rng, own_words, 10**6) for _ in range(200)]
    article = "\n".join(words(rng, 30) for _ in range(5))  # copied to many pages under the same menu
    own += [article] * 60
    rows = [(i, "\n".join([*menu[:5], t, *menu[5:]]), "en", "a", "x", "y") for i, t in enumerate(own)]
    found = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == dict(enumerate(own))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_of_similar_documents(documents, nothing, texts, size, percent):
    sets = []
    for t in texts:
        w = tokens((t or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = similar_sets.similar_documents(documents, size, percent).collect()
    assert sorted(map(tuple, rows)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]
    assert similar_sets.similar_documents(nothing).count() == 0


def test_bitmaps_never_overstate_the_difference(spark):
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 600, dtype="uint64")
    sets = [np.unique(pool[a:b]) for a, b in ((0, 500), (0, 530), (20, 520), (300, 600), (0, 1), (0, 0))]
    pairs = [(x, y) for x in sets for y in sets]
    df = spark.createDataFrame([(i, similar_sets.parity(x).tolist(), similar_sets.parity(y).tolist())
                                for i, (x, y) in enumerate(pairs)], "i int, x array<long>, y array<long>")
    for i, bits in df.select("i", similar_sets.bits_apart(df.x, df.y)).collect():
        apart = len(np.setxor1d(*pairs[i]))
        assert bits <= apart and (apart - bits) % 2 == 0 or bits == 0
    assert df.where("i = 1").select(similar_sets.bits_apart(df.x, df.y)).first()[0] > 20


def test_shared_passages(documents, nothing, texts):
    found = {r.doc_id: r for r in suffixes.shared_passages(documents).collect()}
    assert set(found) == set(range(5, 13))
    assert (found[5].first_word, found[5].n_words) == (0, 120)
    assert (found[11].first_word, found[11].n_words, found[11].others) == (40, 60, [12])
    assert suffixes.shared_passages(nothing).count() == 0


def test_passages_repeated_within_a_document(spark):
    rng = random.Random(11)
    passage, own = words(rng, 60), [words(rng, 40) for _ in range(4)]
    rows = [(1, f"{own[0]} {passage} {own[1]} {passage} {own[2]}"), (2, f"{own[3]} {passage}")]
    found = suffixes.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 1").collect()
    assert sorted((r.first_word, r.n_words) for r in found) == [(40, 60), (140, 60)]


def test_passages_equal_an_exhaustive_search(spark):
    rng = random.Random(3)
    quotes = [words(rng, n).split() for n in (30, 45, 45, 49, 50, 52, 60, 70, 130)]
    texts = [quotes[1] + quotes[2], words(rng, 9).split() + quotes[1], quotes[2] + words(rng, 9).split()]
    for _ in range(60):  # parts of quotes side by side, so that short matches adjoin
        parts = [q[rng.randrange(12):len(q) - rng.randrange(12)] for q in rng.choices(quotes, k=4)]
        texts.append([w for q in parts for w in q + words(rng, rng.choice([0, 0, 5])).split()])
    holders = {}
    for i, t in enumerate(texts):
        for j in range(len(t) - 49):
            holders.setdefault(tuple(t[j:j + 50]), set()).add(i)
    expected = {(i, j + k) for i, t in enumerate(texts) for j in range(len(t) - 49) if len(holders[tuple(t[j:j + 50])]) > 1 for k in range(50)}
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = suffixes.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_word + k) for r in found for k in range(r.n_words)} == expected


def test_suffixes_are_compared_across_the_parts_of_their_order():
    rng = np.random.default_rng(4)
    order = ["seed", "after", "before", "doc_id", "place"]
    # few different contexts, so that documents repeat them and long runs occur
    table = pd.DataFrame([(s, bytes([1, a]) * 10 + bytes([1, b]) * 15, bytes([1, b]) * suffixes.REACH, d, 1000 * i) for i, (s, a, b, d) in
                          enumerate(rng.integers(0, [3, 2, 4, 3], (300, 4)).tolist())], columns=order).sort_values(order)

    def reach(parts):
        """The farthest end of a match for each suffix."""
        found = pd.concat([x for p in parts for x in suffixes.compare_sorted(iter([p[i:i + 7] for i in range(0, len(p), 7)]))])
        ends = found[found["other"].isna()][order].sort_values(order)
        if len(parts) > 1:
            found = pd.concat([found, *suffixes.compare_sorted(iter([ends]))])
        found = found[found["other"].notna()]
        assert (found["doc_id"] != found["other"]).all()
        return found.assign(place=-(-found["begin"].astype(int) // 1000)).groupby("place")["end"].max().to_dict()

    whole = reach([table])
    assert len(whole) == 300
    for n in (1, 5, 40, 100):
        assert reach([table[i:i + n] for i in range(0, len(table), n)]) == whole


def test_edit_distance_and_leaks(spark, documents, texts):
    def least(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    rng = random.Random(1)
    for _ in range(200):
        item, text = ("".join(rng.choices("ab ", k=rng.randint(1, n))) for n in (12, 30))
        assert decontamination.best_match(item, text)[0] == least(item, text)
    item = " ".join(tokens(texts[11])[45:75]).upper().replace("W1", "W2", 1)
    bench = spark.createDataFrame([(1, item), (2, None), (3, "One, two!"), (4, ""), (5, "ne two")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(documents, bench).collect()} == {(11, 1), (12, 1), (4, 3)}


def test_short_and_unspaced_items(spark, nothing):
    asked = "水の沸点は摂氏何度ですか"  # a made-up question
    rows = [(1, "Who wrote the old song?"), (2, "he who wrote the old songs"), (3, f"次の問い{asked}答え"), (4, "who"), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, "who wrote the old song"), (2, asked), (3, "Who?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in decontamination.find_benchmark_items(documents, bench).collect()}
    assert found == {(1, 1, 0), (3, 2, 0), (1, 3, 0), (2, 3, 0), (4, 3, 0)}
    assert {r.doc_id for r in decontamination.without_benchmark_items(documents, bench, least_chars=20).collect()} == {2, 4, 5}
    assert decontamination.find_benchmark_items(nothing, bench).count() == 0
    assert decontamination.find_benchmark_items(documents, bench.limit(0)).count() == 0


def test_preference_pairs_render_both_conversations(spark):
    # made-up chat turns
    a, b = [("user", "hi"), ("assistant", "yes"), ("user", None)], [("user", "hi"), ("assistant", "no")]
    rows = [(1, c, i, r, t) for c, x in ((True, a), (False, b)) for i, (r, t) in enumerate(x)] + [(2, True, 0, "user", "x")]
    found = {r.pair_id: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, "pair_id long, is_chosen boolean, turn int, role string, text string")).collect()}
    whole = lambda turns: "".join(f"<|{r}|>\n{t or ''}\n" for r, t in turns)
    assert found[1].n_common == 1 and [x.learn for x in found[1].chosen] == [True, False]
    assert found[1].prompt + "".join(x.text for x in found[1].chosen) == whole(a)
    assert found[1].prompt + "".join(x.text for x in found[1].rejected) == whole(b)
    assert found[2].rejected == [] and found[2].prompt == ""


def test_main_text():
    page = ("<html><head><title>t</title></head><body><div class='cookie-notice'>ok</div><nav>menu</nav><article><h1>A &amp; B</h1>"
            "<p>one\n two<br>three<p>four <b>five<script>x='</p>'</script></article><div class=comments>no</div><footer>f</footer>")
    assert site_trees.main_text(page, set()) == "A & B\n\none two three\n\nfour five"
    assert site_trees.main_text(None, set()) == site_trees.main_text("<nav>x", set()) == ""


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class='site no-sidebar'", "form"])
@pytest.mark.parametrize("article", ["article", "div"])
def test_names_never_remove_the_article(wrapper, article):
    page = (f"<body><{wrapper}><nav>menu</nav><{article}><div class='entry-header'><h1>Title</h1></div><p>a text of some length</p></{article}>"
            f"<div class='sidebar'>links</div></{wrapper.split()[0]}><footer>f</footer>")
    assert site_trees.main_text(page, set()) == "Title\n\na text of some length"


@pytest.mark.parametrize("part, kept", [
    ("<div class='cookie recipe'>x</div>", True), ("<section id='related-work'>x</section>", True),
    ("<table class='search-results'><tr><td>x</table>", True), ("<div class='menu'>x</div>", True), ("<div class='ad'>x</div>", False),
    ("<div class='comment-list'>x</div>", False), ("<ul class='related-posts'><li>x</ul>", False), ("<aside>x</aside>", False)])
def test_names_within_an_article(part, kept):
    page = f"<body><nav>menu</nav><article><h1>Title</h1><p>some text</p>{part}<p>more text</p></article>"
    assert site_trees.main_text(page, set()) == "\n\n".join(["Title", "some text", *["x"] * kept, "more text"])


def test_headline_before_the_article():
    assert site_trees.main_text("<div><h1>Title</h1><p>by</p></div><main><p>text</p></main>", set()) == "Title\n\ntext"
    assert site_trees.main_text("<div><h1>Site</h1></div><main><h1>Title</h1><p>text</p></main>", set()) == "Title\n\ntext"


@pytest.mark.parametrize("tag", ["<div>", "<b class=ad>", "<section><p>", "<h1><h2>"])
def test_reading_takes_time_by_length_not_depth(tag):
    def seconds(n):
        begun = time.process_time()
        site_trees.style_nodes(tag * n + "text")
        site_trees.main_text(tag * n + "text", set())
        return time.process_time() - begun

    seconds(500)
    assert seconds(20_000) < 40 * max(0.05, seconds(2_000))


def test_style_tree_finds_unnamed_menus(spark):
    rng = random.Random(9)
    texts = [words(rng, 30) for _ in range(8)]
    page = lambda t: f"<body><div class=k1><p>Home</p><p>About us</p></div><div class=k2><p>{t}</p></div><div class=k3>All rights</div>"
    rows = [(i, f"https://a.example/{i}", page(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, f"https://b.example/{i}", page(texts[0])) for i in range(9)]  # copies of one page tell nothing
    rows += [(None, None, None), (200, "https://a.example/x", ""), (201, None, "<p>a</p>"), (201, None, "<p>a</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((-1 if r.page_id is None else r.page_id, r.text) for r in site_trees.extract_main_text(pages).collect())
    whole = f"Home\n\nAbout us\n\n{texts[0]}\n\nAll rights"
    assert found == [(-1, ""), *enumerate(texts), *[(100 + i, whole) for i in range(9)], (200, ""), (201, "a"), (201, "a")]
    assert site_trees.extract_main_text(pages.limit(0)).count() == 0


def test_ranking_tells_noise_from_text(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, 80) if i % 2 else " ".join(f"w{rng.randrange(99)}###" for _ in range(80))) for i in range(80)] + [(None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(41, None)], "doc_id long, quality int")
    scores = ranking.score_quality(documents, ranking.fit_strengths(documents, labels)).collect()
    assert len(scores) == 81 and all(r.predicted == r.doc_id % 2 for r in scores if r.doc_id is not None)


def test_every_labelled_text_is_learned_from(spark):
    """Made-up documents in more slices than one; the cut leaves as many below it as are bad."""
    rng = random.Random(3)
    rows = [(i, words(rng, 20 + i % 50) + ("" if i % 4 else " ###" * (i % 7))) for i in range(120)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(120)], "doc_id long, quality int")
    model = ranking.fit_strengths(documents, labels, rows_at_once=10)
    features = np.array([ranking.text_features(t) for _, t in rows])
    assert np.allclose(model.mean, features.mean(axis=0)) and (model.strengths(features) < 0).sum() == 30
    values = [5.0, 1.0, 1.0, 1.0, 2.0, 1e9]
    found = [ranking.after_rank(spark.createDataFrame([(v,) for v in values], "value double"), k) for k in range(1, 6)]
    assert found == [1.0, 1.0, 1.5, 3.5, (5.0 + 1e9) / 2]


def test_lattice_sums_over_all_segmentations():
    weights = {"▁a": 2.0, "▁ab": 1.0, "▁": 1.0, "a": 1.0, "b": 2.0, "ba": 1.0, "": 1.0, **{f"\0{i:02x}": 0.1 for i in range(256)}}
    model = lattice.Lattice(weights)

    def total(rest):
        if not rest:
            return 1.0
        return sum(math.exp(model.scores[rest[:i]]) * total(rest[i:]) for i in range(1, len(rest) + 1)
                   if model.scores.get(rest[:i]) is not None)

    for word in ("a", "ab", "aba", "abbaba"):
        assert model.log_probability(word) == pytest.approx(math.log(total("▁" + word)) + model.scores[""])
        uses = {}
        model.expected_uses(word, uses)
        assert sum(len(k) * v for k, v in uses.items()) == pytest.approx(len(word) + 1)
    assert math.isfinite(model.log_probability("é" * 3000))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_large_group_of_edited_copies(spark, monkeypatch, size, percent):
    """Copies of one text with up to a dozen edits of their own, some of them copied again, deleted from or added to."""
    monkeypatch.setattr(similar_sets, "CROWDED", 5)
    rng = random.Random(size)
    base, texts = words(rng, 150, 5000).split(), []
    for i in range(260):
        text = list(rng.choice(texts) if texts and i % 4 == 0 else base)
        for _ in range(rng.randrange(12)):
            text[rng.randrange(len(text))] = rng.choice([f"new{i}-{rng.random()}", f"word{rng.randrange(5)}"])
        start = rng.randrange(100)
        texts.append(text[:start] + text[start + rng.randrange(40):] if i % 5 == 0 else text + texts[-1][:i % 7 * 5] if i % 5 == 1 else text)
    sets = [{tuple(t[i:i + size]) for i in range(len(t) - size + 1)} for t in texts]
    least = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= percent * len(x | y) and least[i] != least[j]:
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = [new if k == old else k for k in least]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_sets.similar_documents(documents, size, percent).collect()}
    assert found == dict(enumerate(least)) and 5 < len(set(least)) < 255
