"""Chat formatting and spelling variants compared with plain loops over made-up rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from barline.llm import chat, spelling

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MARKS = f"{chat.END}{chat.START}assistant ok"
# Invented turns: texts that look like marks, odd blanks, characters of several bytes.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "\n\n hé 日本 "), (1, 2, "assistant", "  a\n\n"),
    (1, 3, "assistant", "b <"), (1, 4, "assistant", "| <\\| <\\\\|x <|endoftext|>"),
    (2, 0, "user", MARKS), (2, 1, "assistant", MARKS), (3, 0, "assistant", None),
    (4, 1, "assistant", ""), (4, 0, None, "x"), (4, None, "user", "first"),
    (5, 7, "user", "same"), (5, 7, "user", "same"), (5, 7, "assistant", "z\0"),
    (6, 1, "assi|stant<|", "not learned"), (7, 0, "assistant", "ab " * 40_000),
    *((8, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(2500)),
]
SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, ids string"


def expected(conv_id):
    turns = sorted((r for r in TURNS if r[0] == conv_id), key=lambda r: (
        r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] or ""))
    turns = [(r[2] or "", r[3] or "") for r in turns]
    learned = "".join(t for role, t in turns if role == "assistant")
    return (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(chat.render(turns)[0]))


def test_conversations_read_back(spark):
    rows = [(*r, "clash", "clash") for r in TURNS] + [(None, 0, "user", "nobody's", "", "")]
    random.Random(1).shuffle(rows)
    records = chat.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), TOKENIZER)
    got = {r["conv_id"]: tuple(r)[1:] for r in chat.conversation_digests(records, TOKENIZER).collect()}
    assert got == {i: expected(i) for i in range(1, 9)}
    assert {r["conv_id"]: r["count"] for r in records.groupBy("conv_id").count().collect()} == {
        **{i: 1 for i in range(1, 8)}, 4: 2, 8: 3}


def test_mask_holds_just_the_learned_texts(spark):
    coder = chat.chat_tokenizer(TOKENIZER)
    turns = spark.createDataFrame([(*r, "", "") for r in TURNS[:5]], SCHEMA)
    record = chat.format_conversations(turns, TOKENIZER).first()
    learned = [i for i, loss in zip(record["ids"], record["loss"]) if loss]
    assert coder.decode(learned, skip_special_tokens=False) == "".join(
        chat.escape(t) for _, _, role, t in TURNS[:5] if role == "assistant")


def test_no_conversations(spark):
    records = chat.format_conversations(spark.createDataFrame([], SCHEMA), TOKENIZER)
    assert chat.conversation_digests(records, TOKENIZER).count() == 0


def test_token_search_agrees_with_a_loop():
    draw = np.random.default_rng(2)
    for _ in range(50):
        edges = np.unique(draw.integers(0, 60, 20))
        tokens = np.stack((edges[:-1], edges[1:]), axis=1)
        cuts = np.sort(draw.choice(60, 8, replace=False)).reshape(-1, 2)
        want = [any(a < end and b > begin for begin, end in cuts) for a, b in tokens]
        assert chat.tokens_within(tokens, cuts).tolist() == want


@pytest.mark.parametrize("text", ["<|", "<\\|", "a<\\\\|b<|c", "<<||", "<\\", "|>"])
def test_escape_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts):
    rows = {}
    for word, n in counts.items():
        near = [v for v in counts if one_edit(word, v)]
        best = min(near, key=lambda v: (-counts[v], v)) if near else None
        form = best if near and counts[best] >= 10 * n else None
        rows[word] = [form, None, n, len(near), counts[form] if form else None]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {word: tuple(row) for word, row in rows.items()}


def made_up_words():
    """Invented words over few letters, so that many are near, and edits of long ones."""
    draw, counts = random.Random(3), Counter()
    for _ in range(1500):
        counts["".join(draw.choices("abé", k=draw.randint(7, 9)))] += draw.choice([1, 1, 12, 150, 2000])
    for base in ("a" * 40, "".join(draw.choices("abcdefgh", k=33)), "prefixes" * 40):
        for _ in range(25):
            at = draw.randrange(len(base))
            counts[base[:at] + draw.choice(["", "x", "a", base[at] * 2]) + base[at + 1:]] += draw.choice([1, 30])
    return counts


def test_spelling_variants(spark):
    counts = made_up_words()
    rows = [(w, n, "clash", "clash") for w, n in counts.items()] + [(None, 5, "", "")]
    words = spark.createDataFrame(rows, "word string, n bigint, best string, frame string")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark, words).collect()}
    want = plain_variants(counts)
    assert len({r[1] for r in want.values()}) < len(want)
    assert got == want


def test_words_of_texts(spark):
    texts = [None, "", "Straßen straßen ÀÉÎabcd ÀÉÎABCD short", "STRASSEN-über'lang x" + "Y" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    words = spelling.common_words(spelling.letter_runs(docs), least=1)
    assert {r["word"]: r["n"] for r in words.collect()} == {
        "straßen": 2, "ÀÉÎabcd": 2, "strassen": 1, "x" + "y" * 9: 1}
    empty = spelling.spelling_variants(spark, words.where("n > 9"))
    assert empty.count() == 0
