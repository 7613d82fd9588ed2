"""Periodic runs, id archives and phrases against brute force and exact round trips, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
from tokenizers import Tokenizer

from sluice.llm import huffman, id_archive, periodic_runs, phrases

DOCS = "doc_id long, text string, lang string, ids string, runs int, n long"
ODD = [None, "", "   \n\t", "one", "é ß 漢字 😀", "a a a a a a a a a a a a a a", "\x01\x02 x\x1c\x1dy", "x" * 3000, "a  b  c　 d's"]


def table(spark, rows):
    """Documents with columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(i, text, lang, "x", 1, None) for i, text, lang in rows], DOCS)


def brute_runs(words, least):
    found = set()
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            length = i + p - start
            primitive = all(words[start : start + length - q] != words[start + q : start + length] for q in range(1, p))
            if length >= max(least, 2 * p) and primitive:
                found.add((start, length, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_longest_lyndon_words_and_runs_equal_brute_force():
    rng = random.Random(1)
    for trial in range(400):
        codes = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 40))]
        codes = (codes * 9)[: len(codes) + 20] if trial % 3 == 0 else codes
        expected = [next((j for j in range(i + 1, len(codes)) if codes[j:] < codes[i:]), len(codes)) - i for i in range(len(codes))]
        assert periodic_runs.lyndon_lengths(codes) == expected
        assert periodic_runs.find_runs(np.array(codes), 4) == brute_runs(codes, 4)


def test_runs_are_found_and_collapsed(spark):
    rng = random.Random(2)
    texts = [*ODD]
    for period in (1, 2, 5, 6, 7, 11, 12, 40):
        for repeats in (1.9, 2, 2.5, 7):
            phrase = [rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(period)]
            lead, tail = ([rng.choice("xyz") for _ in range(rng.randrange(30))] for _ in range(2))
            texts.append("\n ".join([*lead, *(phrase * 8)[: int(period * repeats)], *tail]))
    texts += texts[-3:]
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(table(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words, 12)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs.collapse_runs(table(spark, [])).count() == 0


def test_code_lengths_are_bounded_and_codes_round_trip():
    rng = np.random.default_rng(1)
    for _ in range(100):
        counts = (rng.pareto(0.7, rng.integers(2, 300)) * 5).astype(np.int64)
        counts[:2] += 1
        bound = int((counts > 0).sum() - 1).bit_length() + 1
        free, tight = huffman.code_lengths(counts, 60), huffman.code_lengths(counts, bound)
        assert tight.max() <= bound and (free * counts).sum() <= (tight * counts).sum()
        assert all(sum(Fraction(1, 2 ** int(x)) for x in lengths if x) == 1 for lengths in (free, tight))
        ids = rng.choice(np.flatnonzero(counts), rng.integers(0, 2000))
        packed, checkpoints = huffman.Encoder(tight).pack(ids)
        assert (huffman.Decoder(tight).unpack(packed, checkpoints, len(ids)) == ids).all()


def test_archive_gives_back_the_librarys_ids_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(id_archive, "BLOCK_IDS", 300)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "ab", "Bc", "é", " ", " ", "'s", "'", "12", ".", "!?", "\x1c", "漢", "<|endoftext|>", "_", "́"]
    texts = [*ODD, *("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200))]
    ids = rng.sample(range(-50, 5000), len(texts))
    rows = [(i, text, None) for i, text in zip(ids, texts, strict=True)] + [(None, "no id", None), (ids[5], texts[5], None)]
    id_archive.write_archive(table(spark, rows), str(tmp_path / "a"), path, end_id=2)
    got = sorted(((r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in id_archive.read_archive(spark, str(tmp_path / "a")).collect()),
                 key=lambda r: r[1])
    start = 0
    for (doc_id, text, _), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), got, strict=True):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert row == (doc_id, start, expected)
        start += len(expected)
    some = {r["doc_id"] for r in id_archive.read_archive(spark, str(tmp_path / "a"), 100, 900).collect()}
    assert some == {i for i in ids if 100 <= i <= 900}
    id_archive.write_archive(table(spark, []), str(tmp_path / "b"), path, end_id=2)
    assert id_archive.read_archive(spark, str(tmp_path / "b")).count() == 0


def brute_phrases(rows, least, top):
    counts, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    scored = {}
    for (lang, p), a in counts.items():
        if len(p) > 1 and a >= least:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            scored[lang, p] = min((2000000 * a // (left + right), k, left, right) for k, (left, right) in enumerate(cuts))
    hidden = {(lang, p[i:j]) for lang, p in scored for i in range(len(p)) for j in range(i + 1, len(p) + 1)
              if j - i < len(p) and 100 * counts[lang, p] >= 80 * counts[lang, p[i:j]]}
    out = []
    for lang in total:
        order = sorted((-s[0], -counts[lang, p], " ".join(p).encode(), s) for (at, p), s in scored.items() if at == lang and (at, p) not in hidden)
        out += [(lang, k, p.decode(), -a, s[2], s[3], total[lang], s[0]) for k, (_, a, p, s) in enumerate(order[:top], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    rng = random.Random(4)
    words = "the The of a one two três ß new york city state x y".split()
    rows = [(i, text, lang) for i, text in enumerate(ODD) for lang in (None, "a language")]
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" "] * 8 + ["  ", "\t", ".", ", ", "\n", "-"]) for _ in range(rng.randrange(40)))
        rows.append((i, text + " new york city" * rng.randrange(3), rng.choice(["aa", "a language", "a languages", None])))
    for least, top in ((5, 2000), (12, 7)):
        got = sorted(tuple(r) for r in phrases.collocations(table(spark, rows), least, top).collect())
        assert got == brute_phrases(rows, least, top)
    assert phrases.collocations(table(spark, [])).count() == 0
