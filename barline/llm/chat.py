"""Conversations as token ids with a mask for training on one role's turns.

A conversation is rendered whole, each turn between its marks, and encoded once. The encoder
tells which code points every token covers; the turns to learn from are found among these sorted
spans by binary search. Marks are single tokens, so no token holds text of two turns. What looks
like a mark inside a text is escaped: ``<|`` gets a backslash, ``<\\|`` one more, and so on.

Turns stand in the order of ``turn``, then of role and text; repeated rows stay repeated. A NULL
text or role is empty, and rows without a ``conv_id`` are left out. BLOCK turn numbers make a
record: only a longer conversation has several, which separate tasks format. An empty table gives
no records. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BREAK, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED = "assistant"
BLOCK = 1024
#: Texts are encoded together until they have so many characters.
BUFFER = 2_000_000


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learned: str = LEARNED) -> tuple[str, np.ndarray]:
    """The text of a conversation, and where in it the texts of the learned role lie."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BREAK}", escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def tokens_within(tokens: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens touch one of the spans; both are rows (begin, end) in ascending order."""
    first = np.searchsorted(tokens[:, 1], spans[:, 0], side="right")
    stop = np.maximum(np.searchsorted(tokens[:, 0], spans[:, 1], side="left"), first)
    steps = np.bincount(first, minlength=len(tokens) + 1) - np.bincount(
        stop, minlength=len(tokens) + 1)
    return np.cumsum(steps)[:-1] > 0


def parse(text: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) of a rendered conversation."""
    for turn in text.split(END)[:-1]:
        role, body = turn.removeprefix(START).split(BREAK)
        yield unescape(role), unescape(body)


def chat_tokenizer(path: str):
    """A byte-level tokenizer with the marks as tokens of their own, after its last id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([START, BREAK, END])
    return tokenizer


def _grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator]]:
    """Rows of sorted batches by their first columns, read as they come."""
    rows = (row for batch in batches for at in range(0, batch.num_rows, 256)
            for row in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)))
    return groupby(rows, key=lambda row: row[:keys])


def format_conversations(turns: DataFrame, tokenizer: str, learned: str = LEARNED) -> DataFrame:
    """Records ``conv_id``, ``part`` (rising within a conversation), token ``ids``, and ``loss``:
    whether a token belongs to a text of the ``learned`` role."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, held, size = chat_tokenizer(tokenizer), [], 0

        def flush() -> pa.RecordBatch:
            found = coder.encode_batch([text for _, (text, _) in held], add_special_tokens=False)
            masks = [tokens_within(np.array(e.offsets, np.int64).reshape(-1, 2), spans)
                     for e, (_, (_, spans)) in zip(found, held)]
            columns = [pa.array([key[i] for key, _ in held], pa.int64()) for i in (0, 1)]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array([e.ids for e in found], pa.list_(pa.int32())),
                 pa.array(masks, pa.list_(pa.bool_()))], ["conv_id", "part", "ids", "loss"])

        for key, rows in _grouped(batches, 2):
            held.append((key, render([(role or "", text or "") for *_, role, text in rows], learned)))
            size += len(held[-1][1][0])
            if size > BUFFER:
                yield flush()
                held, size = [], 0
        yield flush()

    part = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1 << 62)).alias("part")
    return (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), part, "turn", "role", "text")
            .repartition("conv_id", "part")
            .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
            .mapInArrow(encode, "conv_id bigint, part bigint, ids array<int>, loss array<boolean>"))


def conversation_digests(records: DataFrame, tokenizer: str) -> DataFrame:
    """What each conversation reads back as, to compare data sets: its number of turns and the
    SHA-256 of role and text, each closed by a line feed; length and SHA-256 of all text under the
    mask; and the length of the rendered text. Each task reads its conversations record by record,
    so memory does not grow with their length."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chat_tokenizer(tokenizer)
        done = []
        for (conv_id,), rows in _grouped(batches, 1):
            turns, learned, n_turns, n_learned, n_chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, loss, ids in rows:
                text = coder.decode(ids, skip_special_tokens=False)
                n_chars += len(text)
                for role, body in parse(text):
                    n_turns += 1
                    turns.update(f"{role}\n{body}\n".encode())
                edges = np.flatnonzero(np.diff(np.concatenate(([0], loss, [0])))).reshape(-1, 2)
                for body in coder.decode_batch([ids[a:b] for a, b in edges]):
                    n_learned += len(unescape(body))
                    learned.update(unescape(body).encode())
            done.append((conv_id, n_turns, turns.hexdigest(), n_learned, learned.hexdigest(), n_chars))
            if len(done) == 10_000:
                yield told(done)
                done = []
        yield told(done)

    def told(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 6
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if i in (2, 4) else pa.int64()) for i, c in enumerate(columns)],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (records.select("conv_id", "part", "loss", "ids").repartition("conv_id")
            .sortWithinPartitions("conv_id", "part")
            .mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, "
                              "loss_chars bigint, loss_sha256 string, formatted_chars bigint"))
