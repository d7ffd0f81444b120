"""Chat transcripts as token sequences with a loss mask, and back again.

Every turn is ``opening mark, text, closing mark``.  Texts are encoded apart from each other and from the marks, whose ids
are reserved, so that no text can form a mark.  Strings in a text that look like a mark get a backslash after their
first character, so the decoded transcript stays unambiguous too.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from apertura.llm.tokens import BYTE_LEVEL_PATTERN

#: Marks in the order of their reserved ids, which follow the vocabulary's.
MARKS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[/ROLE]")
#: Opening and closing mark of each role.  Any other role is spelled out: [ROLE]name[/ROLE]text</s>
TURNS = {"assistant": ("<s>", "</s>"), "user": ("[INST]", "[/INST]"), "system": ("<<SYS>>", "<</SYS>>")}

_MARK = "|".join(f"(?:{regex.escape(m[0])}\\\\*{regex.escape(m[1:])})" for m in sorted(MARKS, key=len, reverse=True))
_escape = regex.compile(_MARK)


def escape(text: str) -> str:
    """Add one backslash after the first character of everything that is a mark but for backslashes there."""
    return _escape.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _escape.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


class ChatCodec:
    """Turns to ids and back, with the ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("chat", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first_mark = max(ranks.values()) + 1
        self.ids = {mark: self.first_mark + i for i, mark in enumerate(MARKS)}

    def encode_turn(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a turn and their loss mask: 1 on the text of the assistant, 0 on marks and all else."""
        encode = lambda s: self.encoding.encode_ordinary(escape(s))
        if role in TURNS:
            start, end = TURNS[role]
            parts = [[self.ids[start]], encode(text), [self.ids[end]]]
        else:
            parts = [[self.ids["[ROLE]"], *encode(role), self.ids["[/ROLE]"]], encode(text), [self.ids["</s>"]]]
        ids = np.concatenate([np.array(p, np.int32) for p in parts])
        steps = np.zeros(ids.size + 1, np.int8)
        if role == "assistant":
            steps[len(parts[0])] += 1
            steps[len(parts[0]) + len(parts[1])] -= 1
        return ids, np.cumsum(steps[:-1], dtype=np.int8)

    def text(self, ids: np.ndarray) -> str:
        return unescape(self.encoding.decode(ids.tolist(), errors="strict"))

    def decode_turn(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text of a turn, from its ids alone."""
        marks = np.flatnonzero(ids >= self.first_mark)
        if ids[0] == self.ids["[ROLE]"]:
            return self.text(ids[1 : marks[1]]), self.text(ids[marks[1] + 1 : marks[2]])
        role = next(r for r, (start, _) in TURNS.items() if self.ids[start] == ids[0])
        return role, self.text(ids[1 : marks[1]])

    def formatted(self, ids: np.ndarray) -> str:
        """The transcript as a string, marks and escapes included."""
        at = np.r_[-1, np.flatnonzero(ids >= self.first_mark), ids.size]
        texts = [self.encoding.decode(ids[a + 1 : b].tolist(), errors="strict") for a, b in zip(at, at[1:])]
        return "".join(t + m for t, m in zip(texts, [*(MARKS[i - self.first_mark] for i in ids[at[1:-1]]), ""]))


@lru_cache(maxsize=2)
def codec(path: str) -> ChatCodec:
    return ChatCodec(path)


def format_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """A row per turn: ``conv_id``, ``start`` (place of its first token in the conversation), ``n`` (number of the turn),
    ``input_ids`` and ``loss_mask``.  A conversation is the concatenation of its rows by ``n``.

    Turns follow each other by ``turn``, then role and text; nulls come first and count as empty text and empty role name.
    Repeated rows are turns of their own.  Turns stream through a task, so a conversation of any length fits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, last, start, n = codec(vocabulary), object(), 0, 0
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != last:
                    last, start, n = conv, 0, 0
                ids, mask = chat.encode_turn(role or "", text or "")
                rows.append((conv, start, n, ids, mask))
                start, n = start + ids.size, n + 1
            if rows:
                kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int8()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 ["conv_id", "start", "n", "input_ids", "loss_mask"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    ordered = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {kind}, start long, n long, input_ids array<int>, loss_mask array<tinyint>")


def transcript_digests(turns: DataFrame, vocabulary: str) -> DataFrame:
    """What the token rows of :func:`format_turns` hold, read back per conversation: ``n_turns``, ``turns_sha256`` (role and
    text, a line break after each), ``loss_chars`` and ``loss_sha256`` (all text under the loss mask), and
    ``formatted_chars`` (length of the transcript as a string)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, last = codec(vocabulary), None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = None

        def finished(rows: list) -> pa.RecordBatch:
            values = [(c, n, a.hexdigest(), k, b.hexdigest(), f) for c, n, a, k, b, f in rows]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*values), kinds)], names)

        for batch in batches:
            kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            rows = []
            for i, conv in enumerate(batch.column("conv_id").to_pylist()):
                ids, mask = (batch.column(c)[i].values.to_numpy() for c in ("input_ids", "loss_mask"))
                if last is None or last[0] != conv:
                    rows += [last] if last else []
                    last = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = chat.decode_turn(ids)
                learnt = chat.text(ids[mask == 1])
                last[1] += 1
                last[2].update(f"{role}\n{text}\n".encode())
                last[3] += len(learnt)
                last[4].update(learnt.encode())
                last[5] += len(chat.formatted(ids))
            if rows:
                yield finished(rows)
        if last:
            yield finished([last])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "n").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
