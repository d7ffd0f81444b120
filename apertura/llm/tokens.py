"""Token counts of whole texts under a byte-level BPE vocabulary, by rank-synchronous merging of arrays.

A text is cut into pre-tokens as the vocabulary file says, each distinct word once.  Each distinct pre-token of a step becomes a run in one
ragged array of symbols; in every round all runs apply their lowest-ranked pair at the same time, until no run has a
pair that merges.  The symbols left are the token count of that pre-token, and a text's count is the sum over its
pre-tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from apertura.llm.text import joined, steps, words

#: How byte-level pre-tokenizers split when the vocabulary file leaves the pattern to them.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NONE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: printable Latin-1 bytes stand for
    themselves, the others follow from code point 256 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class PairMerger:
    """Counts tokens with the vocabulary of a ``tokenizers`` JSON file (BPE over bytes)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE":
            raise ValueError(f"{path}: a BPE model is needed, not {model['type']}")
        vocab = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        letters = byte_symbols()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.last = np.array([vocab[c + end] for c in letters], dtype=np.int64)
        self.width = max(vocab.values()) + 1
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made
        self._read_text_steps(spec)

    def _read_text_steps(self, spec: dict) -> None:
        flat = lambda part, inner: [] if part is None else part[inner] if part["type"] == "Sequence" else [part]
        self.nfc = self.lower = self.one_space = False
        for step in flat(spec["normalizer"], "normalizers"):
            if step["type"] == "NFC":
                self.nfc = True
            elif step["type"] == "Lowercase":
                self.lower = True
            elif step["type"] == "Replace" and step["pattern"] == {"Regex": "\\s+"} and step["content"] == " ":
                self.one_space = True
            else:
                raise ValueError(f"normalizer {step} isn't supported")
        pattern = None
        for step in flat(spec["pre_tokenizer"], "pretokenizers"):
            if step["type"] == "Split" and step["behavior"] == "Removed" and step["invert"]:
                pattern = step["pattern"]["Regex"]
            elif step["type"] == "ByteLevel" and not step["add_prefix_space"]:
                pattern = BYTE_LEVEL_PATTERN if step.get("use_regex", True) else pattern
            else:
                raise ValueError(f"pre-tokenizer {step} isn't supported")
        # \s means Unicode white space here; Python's class also holds four control characters
        exact = pattern.replace("[^\\s", "[^\\p{White_Space}").replace("\\s", "\\p{White_Space}")
        self.find, self.find_or_break = regex.compile(exact).findall, regex.compile(exact + "|\n").findall
        self.spaces = regex.compile(r"\p{White_Space}+")
        self.by_word = " " not in pattern and "|\\s" not in pattern  # then no pre-token holds white space
        self.one_space &= not self.by_word
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def pre_tokens(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens of a text, and how many special strings it holds (each is one token)."""
        parts = self.special.split(text) if self.special else [text]
        found: list[str] = []
        for part in parts:
            found += self.find(self.normal(part))
        return found, len(parts) - 1

    def normal(self, text: str) -> str:
        if self.nfc and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.one_space:
            text = self.spaces.sub(" ", text)
        # letter by letter: the form of sigma doesn't depend on its neighbours
        return text.replace("Σ", "σ").lower() if self.lower else text

    def merged_lengths(self, runs: pa.Array) -> np.ndarray:
        """Tokens of each non-empty pre-token."""
        if not len(runs):
            return np.zeros(0, np.int64)
        sizes = pc.binary_length(runs).to_numpy().astype(np.int64)
        raw = np.frombuffer(joined(runs, "").as_buffer(), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.last[raw[ends - 1]]
        owner = np.repeat(np.arange(len(runs)), sizes)
        count = np.ones(len(runs), np.int64)
        # rank[i] belongs to the pair of symbols i and i + 1; the last symbol of a run has none
        rank = np.full(symbols.size, NONE)
        self._rank(rank, symbols, owner, np.arange(symbols.size - 1))
        while symbols.size:
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[first, symbols.size])
            lowest = np.minimum.reduceat(rank, first)
            active = lowest < NONE
            count[owner[first[~active]]] = lengths[~active]
            hit = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank < NONE))
            # in a run of overlapping hits (x x x) every other one merges, from the left
            start = np.flatnonzero(np.r_[True, np.diff(hit) != 1])[: hit.size]
            hit = hit[(np.arange(hit.size) - np.repeat(start, np.diff(np.r_[start, hit.size]))) % 2 == 0]
            symbols[hit] = self.made[rank[hit]]
            keep = np.repeat(active, lengths)
            keep[hit + 1] = False
            at = (np.cumsum(keep) - 1)[hit]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            self._rank(rank, symbols, owner, np.r_[at[at > 0] - 1, at])
        return count

    def _rank(self, rank: np.ndarray, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> None:
        """Look up anew the ranks of the pairs that start at the given places."""
        rank[at] = NONE
        at = at[at < symbols.size - 1]
        at = at[owner[at] == owner[at + 1]]
        key = symbols[at] * self.width + symbols[at + 1]
        found = np.minimum(np.searchsorted(self.keys, key), self.keys.size - 1)
        rank[at] = np.where(self.keys[found] == key, self.ranks[found], NONE)

    def text_counts(self, batch: list[str]) -> np.ndarray:
        """Token count of each text, special strings included."""
        split = [self.pre_tokens(t) for t in batch]
        distinct = list(set().union(*(found for found, _ in split)))
        known = dict(zip(distinct, self.merged_lengths(pa.array(distinct, pa.string())).tolist())).__getitem__
        return np.array([sum(map(known, found)) + special for found, special in split], np.int64)

    def word_counts(self, distinct: pa.Array) -> np.ndarray:
        """Token count of each word: all are cut in one go, joined by line breaks that come back as pre-tokens."""
        lines = joined(distinct, "\n").as_py()
        if self.special and self.special.search(lines):
            return self.text_counts(distinct.to_pylist())
        found = pa.array(self.find_or_break(self.normal(lines)), pa.string()).dictionary_encode()
        which = found.indices.to_numpy()
        counts = self.merged_lengths(found.dictionary)[which]
        breaks = np.flatnonzero(which == pc.index(found.dictionary, "\n").as_py())
        total = np.r_[0, np.cumsum(counts)]
        return total[np.r_[breaks, counts.size]] - total[np.r_[0, breaks + 1]]

    def counts(self, batch: pa.Array) -> np.ndarray:
        """Token count of each text of an Arrow string array; a null has none."""
        if not self.by_word:
            return self.text_counts([t or "" for t in batch.to_pylist()])
        found, owner = words(batch)
        if not len(found):
            return np.zeros(len(batch), np.int64)
        counts = self.word_counts(found.dictionary)[found.indices.to_numpy()]
        return np.bincount(owner, counts, len(batch)).astype(np.int64)


@lru_cache(maxsize=2)
def merger(path: str) -> PairMerger:
    return PairMerger(path)


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file that every Python process can open.  No begin, end or
    added tokens count; special strings inside a text count one token each.  A null text counts as empty (0 and 0),
    repeated rows are counted each, and other columns are ignored.  Nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = merger(vocabulary)
        for step in steps(batches, "text", 8 << 20):
            sizes = pc.fill_null(pc.binary_length(step.column("text")), 0).cast(pa.int64())
            counts = pa.array(model.counts(step.column("text")))
            yield pa.RecordBatch.from_arrays([step.column(0), sizes, counts], [key, "n_bytes", "n_tokens"])

    rows = docs.select(docs[key].alias(key), docs[text].alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")
