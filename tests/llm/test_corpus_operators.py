"""Corpus operators against brute force, exact round trips and held-out rows, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from sluice.llm import (benchmark_leaks, language_id, page_text, piece_encoding, quality_rules, secrets,
                        similarity_join, token_counts, toxicity)

SYLLABLES = "ta ko mi re su la no vi pe du ge".split()
DOCS = "doc_id long, text string, lang string, words int, spans string, n_chars long"
ODD = [None, "", "   \n\t", "one", "é ß 漢字 😀", "a a a a a a a a a", "\x01\x02 token = abcdefgh \x03", "x" * 3000]


def made_up(rng: random.Random, words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def table(spark, texts: list[str | None], langs: list[str | None] | None = None):
    """Documents with columns whose names clash with those the operators use inside."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, lang, 1, "x", None) for i, (t, lang) in enumerate(zip(texts, langs, strict=True))], DOCS)


def result(df) -> dict:
    return {row[0]: row for row in df.collect()}


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize(("shingle", "threshold"), [(3, 90), (5, 80), (2, 60)])
def test_similarity_components_equal_brute_force(spark, shingle, threshold):
    rng = random.Random(3)
    texts = [*ODD, *ODD]
    for size in (8, 12, 30, 60, 120):
        for _ in range(4):
            base = made_up(rng, size).split()
            for edits in (0, 0, 1, 1, 2, 3, 4):
                copy = base[:]
                for _ in range(edits):
                    copy[rng.randrange(size)] = made_up(rng, 1)
                texts.append(" ".join(copy).upper() if edits == 1 else " \n".join(copy))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + shingle]) for i in range(max(len(words) - shingle + 1, min(len(words), 1)))}

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= threshold * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = result(similarity_join.jaccard_components(table(spark, texts), shingle, threshold))
    assert [(got[i][1], got[i][2]) for i in range(len(texts))] == [(len(s), c) for s, c in zip(sets, label, strict=True)]


def test_outlines_keep_every_link_across_lengths_and_drop_unrelated_sets(spark):
    rng = np.random.default_rng(2)
    rows, pairs, linked = [], [], set()
    for size in (1, 60, 66, 130, 260, 1030):  # some shortened sets get an outline of half the length
        full = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        other = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        for tokens in (full, full[: -(-len(full) * 4 // 5)], other):
            outline = similarity_join.parities(tokens, similarity_join.outline_words(len(tokens)))
            rows.append((len(rows), len(tokens), outline.view(np.int64).tolist()))
        first = len(rows) - 3
        pairs += [(first, first + 1), (first + 1, first), (first, first + 2)]
        linked |= {(first, first + 1), (first + 1, first)}
    sizes = spark.createDataFrame(rows, "id long, n_shingles long, outline array<long>")
    kept = similarity_join.close_pairs(spark.createDataFrame(pairs, "a long, b long"), sizes, 80).collect()
    assert {tuple(r) for r in kept} == linked


def test_deletion_entries_find_sets_that_differ_in_one_shingle_per_segment():
    rng = np.random.default_rng(1)
    bounds = similarity_join.band_bounds(1000)
    for size in (20, 40, 100):
        assert similarity_join.allocate(size, 90, 10**14)[1] > 0
        full = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        for _ in range(20):
            less = np.delete(full, rng.choice(len(full), len(full) // 10, replace=False))
            entries = [set(similarity_join.index_entries(x, 90, 10**14, bounds).tolist()) for x in (full, less)]
            assert entries[0] & entries[1]


def test_quality_measures_and_verdicts(spark):
    rng = random.Random(5)
    good = made_up(rng, 200)
    texts = [*ODD, good, "### " * 80 + good, good[:400] + "\n" + good[:400] + "\n" + good[:400], "same line here\n" * 40]
    docs = table(spark, texts)
    got = result(quality_rules.judge(docs.select("doc_id", "text")))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[i].asDict()
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and [r[0] for r in kept.collect()] == [len(ODD)] == [i for i in got if got[i]["kept"]]


def test_secrets_are_found_and_redacted(spark):
    # All credentials here are made up for the test.
    rng = random.Random(9)
    text = "é api_key: 'abc' AKIA" + "Q7" * 9 + " Password=tok=en=123456 " + "0f" * 14 + " then " + "qX7bV2mK9pLw4ZtR8sYc3NdF" + " end"
    texts = [*ODD, text, *(made_up(rng, 60) for _ in range(40))]
    docs = table(spark, texts)
    rows = result(secrets.find_secrets(docs).select("doc_id", "secrets"))
    kinds = [secrets.KINDS[s["rank"]] for s in rows[len(ODD)][1]]
    assert kinds == ["access", "assign", "hex", "random"]
    assert all(texts[len(ODD)][s["start"] : s["end"]].endswith(s["value"]) for s in rows[len(ODD)][1])
    assert not any(rows[i][1] for i in range(len(ODD) + 1, len(texts)))
    clean = result(secrets.redact(docs))
    assert clean[len(ODD)]["text"] == "é api_key: 'abc' [secret] [secret] [secret] then [secret] end"
    assert clean[0]["text"] is None and clean[len(ODD) + 3]["text"] == texts[len(ODD) + 3]


def test_encoding_and_counts_equal_the_library(spark, model_path):
    library = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(2)
    texts = [*ODD, " lead", "trail ", "▁ mark", "<s> x </s>", *("".join(rng.choices("ab  é漢😀\n▁", k=30)) for _ in range(50))]
    docs = table(spark, texts)
    encoded, counted = result(piece_encoding.encode_documents(docs, model_path)), result(token_counts.count_tokens(docs, model_path))
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        row = encoded[i]
        assert np.frombuffer(row["ids"], "<u4").tolist() == [1, *ids, 2]
        assert row["decoded"] == library.decode(ids)
        starts, ends = (np.frombuffer(row[c], "<u4") for c in ("starts", "ends"))
        assert starts[1:].tolist() == ends[:-1].tolist() and ends[-1] == len((text or "").encode())
        assert tuple(counted[i]) == (i, len((text or "").encode()), len(ids))


def test_changed_benchmark_items_are_found(spark):
    rng = random.Random(4)
    items = [made_up(rng, 30) for _ in range(20)]
    changed = [item[:40] + "x" + item[41:70] + item[71:] for item in items]
    texts = [*ODD, *(f"{made_up(rng, 50)}\n{c.upper()} {made_up(rng, 50)}" for c in changed), *(made_up(rng, 200) for _ in range(30))]
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    found = {(r[0] - len(ODD), r[1]) for r in benchmark_leaks.find_leaks(table(spark, texts), bench).collect()}
    assert found == {(i, i) for i in range(20)}
    assert benchmark_leaks.find_leaks(table(spark, texts), bench.limit(0)).count() == 0
    assert benchmark_leaks.without_leaks(table(spark, texts), bench).count() == len(texts) - 20


def test_leak_search_reaches_its_recall_at_most_edits(spark):
    rng = random.Random(12)
    items = [made_up(rng, 30) for _ in range(300)]

    def edited(text):
        letters = list(text)
        for _ in range(len(text) * 19 // 100):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randrange(2)] = rng.choice(["", "x", "q"])
        return "".join(letters)

    texts = [f"{made_up(rng, 20)} {edited(item)} {made_up(rng, 20)}" for item in items]
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r[0], r[1]) for r in benchmark_leaks.find_leaks(table(spark, texts), bench).collect()}
    assert found <= {(i, i) for i in range(300)} and len(found) >= 300 * (benchmark_leaks.RECALL - 0.03)


def test_page_text_keeps_the_article_alone(spark):
    def page(i, body):
        return (f"<html><head><title>t{i}</title><script>if (a<b) x='</p>'</script></head><body><nav><a href=/>menu {i}</a></nav>"
                f"<div class='cookie-notice'>we use {i}</div><div class=post>{body}</div><aside>side {i}</aside>"
                f"<section id=comments><p>reader {i}</section><footer>&copy; {i}</footer></body></html>")

    pages = [(i, "http://a.example/x", page(i, f"<h1>Title&nbsp;{i}</h1><p>some <b>bo</b>ld\n text &amp; more {i}<p>last {i}")) for i in range(5)]
    pages += [(5, None, "<article>alone</article> around"), (6, "http://b.example", None), (7, "http://b.example", "")]
    got = result(page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")))
    assert [got[i]["text"] for i in range(5)] == [f"Title {i} some bold text & more {i} last {i}" for i in range(5)]
    assert [got[i]["text"] for i in (5, 6, 7)] == ["alone", "", ""]


def test_page_text_keeps_title_and_lead_on_small_and_large_hosts(spark):
    def page(i, wrapper):
        return (f"<body class='home sidebar-right'><div class='site-header'>Site {i}</div><{wrapper} class='post has-comments'><h1>Title {i}</h1><p>lead {i}</p>"
                f"<svg viewBox='0 > 1' /><button-group>x</button-group><div class=text>{'long text ' * 30}{i}<svg><path/></svg><section id=related-work>work {i}</section>"
                f"<div class='related-posts'>other {i}</div><button>press</button></div></{wrapper}><div id=comments>reader {i}</div></body>")

    pages = [(100 * host + i, f"http://{host}.example/{i}", page(i, wrapper)) for host, (n, wrapper) in enumerate([(2, "article"), (5, "article"), (5, "main")])
             for i in range(n)]
    got = result(page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")))
    assert {k: r["text"] for k, r in got.items()} == {
        k: f"Title {k % 100} lead {k % 100} x {'long text ' * 30}{k % 100} work {k % 100}" for k, _, _ in pages}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    sounds = {"xa": ["ta", "ko", "mi"], "xb": ["tö", "kä", "mi"], "xc": ["st", "ra", "ing"]}
    langs = [lang for lang in sounds for _ in range(60)]
    texts = [made_up(rng, 30, sounds[lang]) for lang in langs]
    trees = language_id.train(table(spark, texts[::2], langs[::2]))
    got = result(language_id.predict_language(table(spark, [*texts[1::2], *ODD, "123 !"]), trees))
    assert [got[i][1] for i in range(90)] == langs[1::2]
    assert [got[i][1] for i in (90, 91, 92, 98)] == ["und"] * 4 and all(0 <= r[2] <= 1 for r in got.values())
    assert result(language_id.predict_language(table(spark, ["text"]), language_id.train(table(spark, []))))[0][1] == "und"


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [made_up(rng, 40) + (" zorgish frumple " + made_up(rng, 20) + " zorgish" if t else "") for t in toxic]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    docs = table(spark, [*texts, *ODD])
    got = result(toxicity.score_toxicity(docs, toxicity.train(docs, labels)))
    assert len(got) == len(texts) + len(ODD) and all(0 <= r[1] <= 1 for r in got.values())
    assert np.mean([(got[i][1] >= 0.5) == toxic[i] for i in range(0, 600, 3)]) > 0.95
    assert all(0 <= r[1] <= 1 for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels.limit(0))).collect())


def test_digest_of_no_secrets_is_that_of_an_empty_text(spark, tmp_path):
    from sluice.llm import queries

    table(spark, ["plain", None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.secret_scans(spark, str(tmp_path)).collect()
    assert {r["base_sha256"] for r in rows} == {hashlib.sha256(b"").hexdigest()} and {r["spans"] for r in rows} == {""}
