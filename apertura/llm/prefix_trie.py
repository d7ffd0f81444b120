"""The trie of conversation prefixes: which conversations start alike, down to which turn.

Every turn shrinks to a record of 20 bytes, so a conversation is a string of records, its *path*.  Sorted paths show the trie: the
records that two neighbours have in common are an edge between them.  Taking the edges with most records in common first, a
union-find merges neighbours into components, and each merge is the node at which they branch.

A task sees a run of neighbouring paths.  Nodes over its first and last path may go on in another task, so it leaves them open: it
hands on only the points of theirs where something ends or branches off.  These contracted forests are merged in the same way, in
longer runs each time, until one run holds the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apertura.llm.text import word_count
from apertura.session import checkpointed

#: Bytes of a turn: 16 of a digest of role and text, 4 with the number of its words.
RECORD = 20
#: Paths that one step merges; the rest of all runs is merged in one task if it has no more points than this.
RUN = 20_000
#: Bytes of paths that one step holds.
RUN_BYTES = 64 << 20
#: Length at which a list of members is cut, in characters.
PIECE = 1 << 20

NO_MEMBERS = hashlib.sha256(b"").hexdigest()
POINT = "path binary, n long, low long, kids long, leaves long, saved long, ends string"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, address binary, parent_address binary")


def _address(path: bytes) -> bytes:
    return hashlib.blake2b(path, digest_size=16).digest()


def _in_common(a: bytes, b: bytes) -> int:
    """Number of records with which both paths start."""
    low, high = 0, min(len(a), len(b)) // RECORD
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * RECORD : middle * RECORD] == b[low * RECORD : middle * RECORD]:
            low = middle
        else:
            high = middle - 1
    return low


class _Forest:
    """The trie over one run of sorted points, built from its edges.

    A point has a ``path``, what is known of the node there beside other points (``n`` members, ``low``: the smallest, ``kids``,
    ``leaves`` and ``saved`` below it) and the digest of the members that end there.  ``last`` tells that nothing can follow in
    another run."""

    def __init__(self, points: list[tuple], last: bool):
        self.paths = [p[0] for p in points]
        self.last = last
        self.nodes: list[list] = []  # rows of NODE
        self.open: list[tuple] = []  # points handed on
        # of each component, by its root: first and last path, depth, n, low, kids, leaves, saved, ends, rows that wait for their
        # parent, whether rows of another run wait for it
        self.top = [[i, i, len(p[0]) // RECORD, *p[1:], [], p[3] > 0] for i, p in enumerate(points)]
        self.root = list(range(len(points)))
        shared = [_in_common(a, b) for a, b in zip(self.paths, self.paths[1:])]
        for i in np.argsort(-np.array(shared, np.int64), kind="stable").tolist():
            self._merge(self._find(i), self._find(i + 1), shared[i])
        if points:
            self._rise(self.top[self._find(0)], -1)

    def _find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def _merge(self, a: int, b: int, depth: int) -> None:
        one, two = self.top[a], self.top[b]
        self._rise(one, depth)
        self._rise(two, depth)
        if len(one[9]) < len(two[9]):
            a, b, one, two = b, a, two, one
        self.root[b] = a
        lows = [x for x in (one[4], two[4]) if x is not None]
        one[0], one[1], one[4] = min(one[0], two[0]), max(one[1], two[1]), min(lows) if lows else None
        for k in (3, 5, 6, 7):
            one[k] += two[k]
        one[8] = one[8] or two[8]
        one[9] += two[9]
        one[10] = one[10] or two[10]
        self.top[b] = None

    def _rise(self, top: list, depth: int) -> None:
        """Finish the nodes of a component that are deeper than ``depth``."""
        path = self.paths[top[0]]
        if not self.last and (top[0] == 0 or top[1] == len(self.paths) - 1):
            if top[2] > depth:
                if top[3]:
                    own = path[: top[2] * RECORD]
                    self.open.append((own, *top[3:9]))
                    at = _address(own) if top[9] else None
                    for row in top[9]:
                        self.nodes[row][9] = at
                top[2:] = [depth, 0, None, 0, 0, 0, None, [], False]
            return
        while top[2] > depth:
            _, _, at, n, low, kids, leaves, saved, ends, waiting, asked = top
            words = int.from_bytes(path[at * RECORD - 4 : at * RECORD], "big") if at else 0
            saved += (n - 1) * words
            leaves = leaves if kids else 1
            for row in waiting:
                self.nodes[row][2] = low
            self.nodes.append([low, at, None, n, kids, leaves, saved, ends or NO_MEMBERS,
                               _address(path[: at * RECORD]) if asked else None, None])
            top[2:] = [at - 1, n, low, 1, leaves, saved, None, [len(self.nodes) - 1], False]


def _arrow(schema: str, rows: list) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a conversation, which follow each other, as its path and a digest of that."""
    last, path = None, []
    schema = "conv_id long, path binary, address binary"
    row = lambda: (last, joined := b"".join(path), _address(joined))
    for batch in batches:
        rows = []
        for conv, record in zip(batch.column("conv_id").to_pylist(), batch.column("record").to_pylist()):
            if conv != last:
                rows += [row()] if last is not None else []
                last, path = conv, []
            if record:
                path.append(record)
        yield _arrow(schema, rows)
    if last is not None:
        yield _arrow(schema, [row()])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of equal conversations, which follow each other, as pieces of a comma-joined list.  A piece has the path if the task
    has cut no other from the list."""
    last, first, ids, size = None, None, [], 0
    schema = "address binary, first long, n long, ids string, path binary"
    for batch in batches:
        rows = []
        for conv, path, address in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "address"))):
            if last is None or address != last[0] or size > PIECE:
                if last is not None:
                    rows.append((last[0], first, len(ids), ",".join(ids), last[1]))
                last = (address, path if last is None or address != last[0] else None)
                first, ids, size = conv, [], 0
            ids.append(str(conv))
            size += len(ids[-1]) + 1
        yield _arrow(schema, rows)
    if last is not None:
        yield _arrow(schema, [(last[0], first, len(ids), ",".join(ids), last[1])])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each list, in order, as a point of the trie."""
    last = None
    row = lambda: (last[1], last[2], last[3], 0, 0, 0, last[4].hexdigest())
    for batch in batches:
        rows = []
        for address, first, n, ids, path in zip(*(c.to_pylist() for c in batch.columns)):
            if last is None or last[0] != address:
                rows += [row()] if last else []
                last = [address, path, n, first, hashlib.sha256(ids.encode())]
            else:
                last[2] += n
                last[4].update(b"," + ids.encode())
        yield _arrow(POINT, rows)
    if last:
        yield _arrow(POINT, [row()])


def _forests(run: int, last: bool):
    """Nodes that are complete within a run of sorted points, and the points that the run hands on."""
    schema = f"{POINT}, {NODE}"
    n_point, n_node = POINT.count(",") + 1, NODE.count(",") + 1

    def merged(points: list) -> Iterator[pa.RecordBatch]:
        forest = _Forest(points, last)
        rows = [(*p, *[None] * n_node) for p in forest.open] + [(*[None] * n_point, *n) for n in forest.nodes]
        for i in range(0, len(rows), 50_000):
            yield _arrow(schema, rows[i : i + 50_000])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, size = [], 0
        for batch in batches:
            for point in zip(*(c.to_pylist() for c in batch.columns)):
                points.append(point)
                size += len(point[0])
                if not last and (len(points) >= run or size >= RUN_BYTES):
                    yield from merged(points)
                    points, size = [], 0
        if points:
            yield from merged(points)

    return build, schema


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns that conversations have, from the empty one (the root) to whole ones.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; ``members`` may name conversations without turns in its
    ``conv_id``.  Turns follow each other by ``turn``, null first; those with the same number in an order drawn from their contents.
    A null role or text counts as empty, a repeated row is a turn of its own, and rows without ``conv_id`` are left out.  Without
    any conversation there is no root.

    ``conv_id``: the smallest conversation with this start; ``depth``: its number of turns; ``parent_conv_id``: that of the node one
    turn up; ``n_convs``: conversations with this start; ``n_children``; ``n_leaves``: nodes without children in the subtree, itself
    included; ``saved_tokens``: words of the last turn times the conversations that could share them instead of repeating them,
    summed over the subtree; ``ends_sha256``: digest of the comma-joined ids of the conversations that end here.

    The records of one conversation have to fit into a task, 20 bytes for each of its turns; texts and members don't.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    record = F.concat(digest, F.unhex(F.lpad(F.hex(word_count(text)), 8, "0")))
    conv = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv, "turn", record.alias("record"))
    if members is not None:
        rows = rows.unionByName(members.select(conv).distinct(), allowMissingColumns=True)
    # by a hash of the id: by the id itself, Spark can take a union's parts for dealt out already, and then deal one of them anew
    rows = rows.where("conv_id is not null").repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "turn", "record")
    paths = checkpointed(rows.select("conv_id", "record").mapInArrow(_paths, "conv_id long, path binary, address binary"))
    # a conversation that many others equal is dealt out by its members first, and only lists of those come together
    pieces = paths.repartitionByRange("address", "conv_id").sortWithinPartitions("address", "conv_id").mapInArrow(
        _pieces, "address binary, first long, n long, ids string, path binary")
    points = checkpointed(pieces.repartition("address").sortWithinPartitions("address", "first").mapInArrow(_groups, POINT))
    nodes, run, last = [], RUN, False
    while not last:
        last = bool(nodes) and points.count() <= run
        build, schema = _forests(run, last)
        ordered = points.coalesce(1) if last else points.repartitionByRange("path")
        found = checkpointed(ordered.sortWithinPartitions("path").mapInArrow(build, schema))
        points = found.where("path is not null").select(*[c.split()[0] for c in POINT.split(", ")])
        nodes.append(found.where("path is null").select(*[c.split()[0] for c in NODE.split(", ")]))
        run *= 2
    trie = nodes[0]
    for more in nodes[1:]:
        trie = trie.union(more)
    # nodes whose parent was finished by a later merge than they
    parents = checkpointed(trie.where("address is not null").select(F.col("address").alias("of"), F.col("conv_id").alias("parent")))
    named = trie.where("parent_address is not null").join(parents, F.col("parent_address") == F.col("of"))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return trie.where("parent_address is null").select(names).union(named.withColumn("parent_conv_id", F.col("parent")).select(names))
