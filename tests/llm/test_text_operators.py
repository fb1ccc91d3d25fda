"""Operators compared with plain loops over small made-up texts."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from barline.llm import (contamination, fingerprints, licences, line_runs, near_duplicates, packing,
                         repeated_passages, simple8b, tokens)
from barline.llm.tokens import PieceTokenizer

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id bigint, text string, hash string, start string"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, odd blanks, empty and long ones."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(300)]
    def words(n):
        return draw.choices(vocabulary, k=n)
    base, passage = words(200), words(60)
    texts = [None, "", "  \n\t ", "word", "a b c", " ".join(words(5000)), " ".join(base)]
    for _ in range(12):
        near = list(base)
        for at in draw.sample(range(200), draw.randint(0, 6)):
            near[at] = draw.choice(vocabulary)
        texts.append(" ".join(near))
    for _ in range(8):
        texts.append(" ".join(words(40) + passage[:draw.randint(45, 60)] + words(30)))
    texts += ["x  y z  \r\n'll  it's", "a\n\nb \n c\x1cd\x00e", "the " * 180]
    for _ in range(20):
        texts.append("\n".join(" ".join(words(draw.randint(3, 9))) for _ in range(8)))
    return texts + texts[5:9]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(7 * i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_library_ids(texts, name):
    coder = PieceTokenizer(f"{TOKENIZERS}/{name}")
    whole = [t or "" for t in texts] + ["İ Σας\nΣ", "é ́", "<|endoftext|> a"]
    ids, starts = coder.encode(whole)
    for i, text in enumerate(whole):
        exact = coder.library.encode(text, add_special_tokens=False).ids
        assert ids[starts[i]:starts[i + 1]].tolist() == exact


def test_forgotten_pieces_do_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_PIECES", 40)
    coder = tokens.PieceTokenizer(f"{TOKENIZERS}/byte_bpe_50k.json")
    for turn in range(6):
        text = " ".join(f"word{i % 60}x{turn // 2}" for i in range(turn * 7, 90))
        assert coder.encode([text])[0].tolist() == coder.library.encode(text).ids
        assert len(coder.uses) == len(coder.pieces) == len(coder.sizes) <= 20 + 60 * 2


def test_simple8b_round_trip():
    draw = np.random.default_rng(3)
    for n in (0, 1, 1023, 1024, 5000):
        values = draw.integers(0, 1 << 63, n, dtype=np.uint64) >> draw.integers(0, 63, n).astype("u8")
        values[: n // 20] |= np.uint64(1 << 63)
        words, blocks, escapes = simple8b.encode(values)
        assert (simple8b.decode(words, blocks, escapes, n) == values).all()


def test_token_files(spark, docs, texts):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    coder = PieceTokenizer(path).library
    folder = simple8b.write_token_files(spark, docs, path, 2)
    got = simple8b.read_token_files(spark, folder, digest=True).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, texts, strict=True):
        ids = coder.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packing(spark, docs, texts):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    coder = PieceTokenizer(path).library
    rows = packing.pack(spark, docs, path, 2).collect()
    bins, pieces = {}, {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, bytes(r.ids)))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    for i, text in enumerate(texts):
        ids = coder.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(pieces[7 * i])
        assert b"".join(p for _, _, p in own) == np.array(ids, "<u4").tobytes()
        assert len(own) == -(-len(ids) // 1024)
    assert len(bins) <= -(-sum(r.length for r in rows) // 1024) + 1
    whole = packing.sequences(packing.pack(spark, docs, path, 2)).collect()
    assert sum(len(r.ids) for r in whole) == 4 * sum(r.length for r in rows)


def test_best_fill_is_the_fullest():
    draw = random.Random(1)
    for _ in range(50):
        items = [draw.randint(1, 30) for _ in range(8)]
        sums = {0}
        for n in items:
            sums |= {s + n for s in sums}
        fill = packing.best_fill({n: items.count(n) for n in items}, 60)
        assert sum(fill) == max(s for s in sums if s <= 60)
        assert all(fill.count(n) <= items.count(n) for n in fill)


def test_repeated_passages(spark, docs, texts):
    first, expected = {}, {}
    split = [split_words(t) for t in texts]
    for i, words in enumerate(split):
        for s in range(len(words) - 49):
            first.setdefault(tuple(words[s:s + 50]), i)
    for i, words in enumerate(split):
        gone = {p for s in range(len(words) - 49) if first[tuple(words[s:s + 50])] < i
                for p in range(s, s + 50)}
        left = " ".join(w for p, w in enumerate(words) if p not in gone)
        expected[7 * i] = (len(words), len(gone), hashlib.sha256(left.encode()).hexdigest())
    got = repeated_passages.remove_repeated(spark, docs, digest=True).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected
    assert len(got) == len(texts) and any(v[1] for v in expected.values())


def test_line_runs(spark, docs, texts):
    seen, expected = {}, {}
    split = [t.split("\n") if t is not None else None for t in texts]
    def runs(lines):
        for s in range(len(lines or [])):
            for run in (lines[s:s + n] for n in (1, 2, 3) if s + n <= len(lines)):
                if len(split_words(" ".join(run))) >= 50 or len(run) == 3 and any(
                        x.strip(" ") for x in run):
                    yield s, tuple(run)
    for i, lines in enumerate(split):
        for s, run in runs(lines):
            seen.setdefault(run, (i, s))
    for i, lines in enumerate(split):
        gone = {p for s, run in runs(lines) if seen[run] < (i, s) for p in range(s, s + len(run))}
        expected[7 * i] = None if lines is None else "\n".join(
            x for p, x in enumerate(lines) if p not in gone)
    repeated = spark.createDataFrame(
        [(10_000, "new\n" + "\n".join(split[-10][2:6]) + "\nend", "", "")], SCHEMA)
    got = line_runs.remove_repeated_lines(spark, docs.union(repeated)).collect()
    found = {r.doc_id: r.text for r in got}
    assert found.pop(10_000) == "new\nend"
    assert found == expected


def test_long_repeated_lines_need_no_neighbours(spark):
    """Made-up lines: one of 55 words, two that hold 60 together, and short common ones."""
    long, half, other = (" ".join(f"{x}{i}" for i in range(n))
                         for x, n in (("a", 55), ("b", 30), ("c", 30)))
    rows = [(1, f"one\n{long}\nyes\n{half}\n{other}"), (2, f"two\n{long}\nno"), (3, long),
            (4, f"{half}\n{other}\nend"), (5, f"{half}\nyes"), (6, "yes"), (7, "one\nyes")]
    got = line_runs.remove_repeated_lines(
        spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in got} == {
        1: (0, rows[0][1]), 2: (1, "two\nno"), 3: (1, ""), 4: (2, "end"), 5: (0, rows[4][1]),
        6: (0, "yes"), 7: (0, "one\nyes")}


def compare_all(texts):
    """Each text's set of shingles and the first text of its group, by comparing all pairs."""
    sets = []
    for t in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split_words(t)]
        n = min(5, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return sets, group


def test_near_duplicates(spark, docs, texts):
    sets, group = compare_all(texts)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(spark, docs).collect()}
    for i, s in enumerate(sets):
        row = got[7 * i]
        assert (row.n_shingles, row.component_id) == (len(s), 7 * group[i])
        assert row.kept == (group[i] == i)


def test_edits_of_one_original_form_one_group(spark):
    """Made-up edits that are less like one another than like their original."""
    draw = random.Random(3)
    base = [f"w{i}" for i in range(104)]
    texts = []
    for _ in range(60):
        edit = list(base)
        edit[draw.randrange(10, 94)] = f"x{draw.random()}"
        edit[draw.randrange(10, 94)] = f"x{draw.random()}"
        texts.append(" ".join(edit))
    texts.insert(40, " ".join(base[:-1]))
    sets, group = compare_all(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark, table).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_near_duplicates_read_texts_twice(spark, texts):
    """Once to describe them, once to look up those that may have a near copy."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    near_duplicates.near_duplicates(spark, table.mapInArrow(counted, table.schema)).collect()
    assert read.value == 2 * len(texts)


def test_licences(spark):
    """The notices are usual licence lines in invented surroundings."""
    rows = [(1, "Foo. Released under the MIT License. MIT-license"), (2, None), (3, ""),
            (4, "license mit general public"), (5, "x Licensed under CC BY-NC 4.0."),
            (6, "under the GNU General\nPublic License, version 3 or Apache license"),
            (6, "MITé license")]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    found = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
             for r in sorted(got, key=lambda r: (r.doc_id, -r.n_words))]
    assert found == [
        (1, 8, 2, 4, 6, "mit", "mit"), (2, 0, 0, None, None, "", ""),
        (3, 0, 0, None, None, "", ""), (4, 4, 0, None, None, "", ""),
        (5, 8, 0, None, None, "", "cc-by-nc"), (6, 11, 2, 3, 9, "apache,gpl", "apache,gpl"),
        (6, 2, 0, None, None, "", "")]
    assert all(0 <= r.score <= 1 for r in got)


def test_other_usual_licences(spark):
    """Usual licence lines in invented surroundings."""
    lines = {"reserved": "(c) Foo. All rights reserved.", "mpl": "the Mozilla Public License, v. 2.0",
             "isc": "Foo: ISC License", "epl": "Eclipse Public License 2.0",
             "cc-by": "x Licensed under CC BY 4.0.", "cc-by-sa": "Licensed under CC BY-SA 4.0",
             "agpl,gpl": "GNU Affero General Public License", "": "all the rights are reserved",
             "gpl,lgpl": "GNU Lesser General Public License",
             "unlicense": "This is free and unencumbered software released into the public domain."}
    table = spark.createDataFrame(list(enumerate(lines.values())), "doc_id int, text string")
    got = {r.doc_id: r.labels for r in licences.scan_licences(table).collect()}
    assert [got[i] for i in range(len(lines))] == list(lines)


def test_contamination(spark, docs):
    """Benchmark items are invented words; documents hold them whole, altered or not at all."""
    draw = random.Random(2)
    def words(n):
        return ["".join(draw.choices("klmnop", k=6)) for _ in range(n)]
    item, short = words(30), words(9)
    altered = [w if i % 7 else "other" for i, w in enumerate(item)]
    mostly_other = [w if i % 2 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(words(20) + item + words(20))), (2, " ".join(words(4) + altered)),
            (3, " ".join(mostly_other)), (4, None), (5, ""), (6, " ".join(short)),
            (7, " ".join(item[9:]).upper()), (1, " ".join(words(20) + item))]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")],
                                  "item_id int, text string")
    found = contamination.find_leaks(
        spark, spark.createDataFrame(rows, "doc_id int, text string"), tests).collect()
    assert {(r.doc_id, r.item_id): r.first_word for r in found} == {
        (1, 1): 20, (2, 1): 4, (6, 2): 0, (7, 1): -9}


def test_masks_reach_every_accepted_overlap():
    """However the words that may differ are spread, some mask finds its words in place."""
    for size in range(contamination.SHORTEST, contamination.PASSAGE + 1):
        spans = [{start + i for i, used in enumerate(mask) if used == "1"}
                 for mask in contamination.MASKS for start in range(size - len(mask) + 1)]
        other = max(n for n in range(size) if (size - n) / size >= contamination.SHARE)
        for replaced in itertools.combinations(range(size), other):
            assert any(span.isdisjoint(replaced) for span in spans), (size, replaced)


def test_spread_replacements_do_not_hide_a_passage(spark):
    """Invented words, of which a fifth is replaced at unfavourable places."""
    items = {1: (15, (0, 6, 7)), 2: (20, (2, 3, 11, 12)), 3: (8, (0,))}
    words = {i: [f"w{i}x{n}" for n in range(size)] for i, (size, _) in items.items()}
    rows = [(i, " ".join("other" if n in items[i][1] else w for n, w in enumerate(words[i])))
            for i in items]
    found = contamination.find_leaks(
        spark, spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(
            [(i, " ".join(w)) for i, w in words.items()], "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(1, 1, 0), (2, 2, 0), (3, 3, 0)}


def test_long_text_of_common_phrases(spark):
    """A made-up text with thousands of phrases that a benchmark item begins with, and the item."""
    item = "one two three four five " + " ".join(f"w{i}" for i in range(15))
    text = " ".join(f"one two three four five {i % 97}" for i in range(16_000))
    docs = spark.createDataFrame([(1, f"{text} {item} end"), (2, text)], "doc_id bigint, text string")
    found = contamination.find_leaks(spark, docs, spark.createDataFrame(
        [(7, item)], "item_id bigint, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 7, 96_000, 1.0)]


def test_long_texts_keep_their_other_lines(spark):
    lines = [f"line {i} of a made-up text" for i in range(30_000)]
    other = [f"another {i}" for i in range(30_000)]
    other[500:600] = lines[500:600]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(other))],
                                 "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in line_runs.remove_repeated_lines(spark, docs).collect()}
    assert got[1]["text"] == "\n".join(lines) and got[2]["n_removed"] == 100
    assert got[2]["text"] == "\n".join(other[:500] + other[600:])


def test_fingerprints(spark, docs, texts):
    text = texts[5]
    grams = {}
    for i in range(len(text) - 15):
        grams[i] = int(fingerprints.winnow(text[i:i + 16])[0][0])
    for size in (64, fingerprints.WINDOW):
        hashes, places = fingerprints.winnow(text, window=size)
        expected = {min(range(s, s + size), key=lambda p: (grams[p], -p))
                    for s in range(len(grams) - size + 1)}
        assert places.tolist() == sorted(expected)
        assert hashes.tolist() == [grams[p] for p in places.tolist()]
    whole = [t or "" for t in texts]
    got = sorted(fingerprints.fingerprint_edits(spark, docs).collect())
    assert len(got) == len(texts)
    for i, row in enumerate(got):
        after, n = whole[(i + 1) % len(whole)], len(whole[i])
        edited = whole[i][:n - n // 2] + after[:n // 2]
        assert row.n_chars == n
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        mine, other = (fingerprints.winnow(t)[0] for t in (whole[i], after))
        assert row.near_next == fingerprints.likeness(mine, other)
        assert row.fingerprint == mine.astype(">u4").tobytes().hex()


def test_short_texts_are_like_their_edits(spark):
    """Made-up texts of 46 to 159 letters: the half that stays is enough to share a hash."""
    draw = random.Random(4)
    rows = [(n, "".join(draw.choices("abcdefgh ", k=n))) for n in range(46, 160)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = fingerprints.fingerprint_edits(spark, table).collect()
    assert len(got) == len(rows) and all(r.near_edited > 0 for r in got)
    assert all(r.near_next == 0 for r in got)


@pytest.mark.parametrize("job", [
    lambda s, d: simple8b.read_token_files(s, simple8b.write_token_files(
        s, d, f"{TOKENIZERS}/word_bpe_49k.json", 2)),
    lambda s, d: packing.pack(s, d, f"{TOKENIZERS}/byte_bpe_50k.json", 2),
    repeated_passages.remove_repeated, line_runs.remove_repeated_lines,
    near_duplicates.near_duplicates, lambda s, d: licences.scan_licences(d),
    lambda s, d: contamination.find_leaks(s, d, d.withColumnRenamed("doc_id", "item_id")),
    fingerprints.fingerprint_edits])
def test_empty_tables(spark, job):
    assert job(spark, spark.createDataFrame([], SCHEMA)).count() == 0
