"""Personal data: patterns, made consistent by a skip-chain random field.

Patterns find what is written in full: mail addresses, network addresses,
payment cards and phone numbers.  The same number often returns in the same
document in a form that no pattern takes, say without its country code.  So
every token with a digit or an ``@`` becomes a node of a conditional random
field; neighbouring groups of digits that make up a number are one token.  Neighbours are linked, and distant tokens that repeat or resemble each
other are all linked to one shared node, so any two are two links apart.  Loopy
message passing then carries a certain label over these links until messages
settle, and tokens it convinces become further spans.

The field's potentials by token shape and for neighbours are log counts of
labels, taken over all documents in one pass; their tables have a fixed size.
A token that no pattern takes has no label of its own there: it counts as what
it repeats, and as nothing personal only if it repeats nothing known.  Tokens
that repeat each other attract with a fixed strength.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import with_text_columns

#: Kinds of personal data; label 0 is anything else, label n the n-th kind.
KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# No address starts inside a run of digits, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9@][^\x20\x09-\x0D]*")
_BLANK = frozenset(" \t\n\x0b\x0c\r")
_CLOSES = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789)")
_OPENS = _CLOSES - {")"} | {"+", "("}
_ADDRESS = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")
#: A group of digits, and what may stand between two groups of one number.
_GROUP = re.compile(r"[0-9+(][^A-Za-z@]*")
_GAP = re.compile(r"[\x20\x09-\x0D]{1,3}(?:[-/.][\x20\x09-\x0D]{1,3})?")
#: Digits by which numbers are compared, and most digits of a phone number.
TAIL, LONGEST = 7, 15

#: Shape of a token: digits (up to 20), dots (up to 3), and four yes-or-no marks.
SHAPES = 21 * 4 * 16
#: Least probability that makes a token personal data beside the patterns.
CERTAIN = 0.9
#: Tokens, at least, of the documents whose messages are passed at once.
TOGETHER = 50_000
#: Messages have settled when none moves by more than this.
SETTLED = 1e-4
#: Two unrelated numbers end in the same seven digits once in 10^7 times, so that
#: much speaks for one label where they do.
SAME = np.log(1e7) * np.eye(LABELS)
#: Least share of a label in a shape, and most that a neighbour's label says as a
#: log ratio. Both keep a repeated number's label from being outvoted.
RARE, NEAR = 1e-3, 1.5


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def patterns(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of everything written in full, by kind and start.
    Kinds count from 0; positions are code points, the end exclusive."""
    found = [(0, a, b) for a, b in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((3, m.start(), m.end()))
    return found


def _shape(token: str, digits: int) -> int:
    marks = ("@" in token) + 2 * ("-" in token or " " in token) + 4 * ("+" in token or "(" in token) \
        + 8 * any(c.isalpha() for c in token)
    return (min(digits, 20) * 4 + min(token.count("."), 3)) * 16 + marks


def _digits(token: str) -> str:
    return "".join(filter(str.isdecimal, token))


def _tokens(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """``(start, end, label)`` of what patterns found, and of the tokens between."""
    at = 0
    spans = sorted((a, b, kind + 1) for kind, a, b in found)
    for start, end, label in [*spans, (len(text), len(text), 0)]:
        for m in _TOKEN.finditer(text, at, max(at, start)):
            first, last = m.span()
            while first > at and text[first - 1] not in _BLANK:
                first -= 1
            while first < last and text[first] not in _OPENS:
                first += 1
            while last > first and text[last - 1] not in _CLOSES:
                last -= 1
            if first < last:
                yield first, last, 0
        if label:
            yield start, end, label
        at = max(at, end)


def _likes(token: str, label: int) -> list[str]:
    """What a token has in common with its repeats, the surest first."""
    if "@" in token or _ADDRESS.fullmatch(token):
        return [token.lower()]
    digits = _digits(token)
    likes = [digits[-TAIL:]] if len(digits) >= TAIL else []
    if label == LABELS - 1:
        # The pattern for phone numbers also takes digits that follow the number.
        ends = accumulate(len(g) for g in re.findall("[0-9]+", token))
        likes += [digits[n - TAIL:n] for n in reversed(list(ends)[:-1]) if n >= 9]
    return likes


def _joined(text: str, tokens: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """``tokens`` with neighbouring groups of digits joined to numbers."""
    known = {}
    for start, end, label in tokens:
        if label:
            digits = _digits(text[start:end])
            for like in _likes(text[start:end], label):
                known.setdefault(like, digits[:digits.rfind(like) + TAIL])
    run: list[tuple[int, int, int]] = []
    for token in tokens:
        start, end, label = token
        group = not label and _GROUP.fullmatch(text, start, end) and not _ADDRESS.fullmatch(text, start, end)
        if run and not (group and text[start] != "+" and _GAP.fullmatch(text, run[-1][1], start)):
            yield from _numbers(text, run, known)
            run = []
        if group:
            run.append(token)
        else:
            yield token
    yield from _numbers(text, run, known)


def _numbers(text: str, run: list[tuple[int, int, int]], known: dict[str, str]) -> Iterator[tuple[int, int, int]]:
    """The numbers in a run of groups: first those that end as a known one does,
    then, from the right, what is left, as long as a phone number can be."""
    groups = [_digits(text[a:b]) for a, b, _ in run]
    digits, at = "".join(groups), [0, *accumulate(map(len, groups))]

    def rest(low: int, high: int) -> list[tuple[int, int, int]]:
        numbers = []
        while high > low:
            begin = high - 1
            while begin > low and at[high] - at[begin - 1] <= LONGEST:
                begin -= 1
            if at[high] - at[begin] < TAIL:
                numbers += reversed(run[begin:high])
            else:
                numbers.append((run[begin][0], run[high - 1][1], 0))
            high = begin
        return numbers[::-1]

    low = 0
    for high in range(1, len(run) + 1):
        whole = known.get(digits[max(at[low], at[high] - TAIL):at[high]])
        if whole:
            begin = high - 1
            # A number may begin with zeros in place of its country code.
            while begin > low and (at[high] - at[begin] < TAIL or at[high] - at[begin - 1] <= len(whole) + 2
                                   and whole.endswith(digits[at[begin - 1]:at[high]].lstrip("0"))):
                begin -= 1
            yield from rest(low, begin)
            yield run[begin][0], run[high - 1][1], 0
            low = high
    yield from rest(low, len(run))


class Graph:
    """Nodes and links of several documents, side by side."""

    def __init__(self):
        self.spans, self.shapes, self.labels, self.near = [], [], [], []
        #: For each node, the first node of its document that it repeats, or itself.
        self.firsts = []

    def add(self, row: int, text: str, found: list[tuple[int, int, int]]) -> None:
        """The tokens of one document; what patterns found is certain."""
        first: dict[str, int] = {}
        before = None
        for start, end, label in _joined(text, list(_tokens(text, found))):
            token, node = text[start:end], len(self.spans)
            self.spans.append((row, start, end))
            self.shapes.append(_shape(token, len(_digits(token))))
            self.labels.append(label)
            if before is not None:
                self.near.append((before, node))
            before = node
            likes = _likes(token, label)
            self.firsts.append(next((first[like] for like in likes if like in first), node))
            for like in likes:
                first.setdefault(like, self.firsts[-1])

    def arrays(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Shapes, labels, and links: between neighbours, and from each repeated
        token to the node it shares with its likes. Shared nodes count on from
        the last token."""
        firsts = np.array(self.firsts, np.int64)
        repeated = np.flatnonzero(self._times() > 1)
        shared = len(firsts) + np.unique(firsts[repeated], return_inverse=True)[1]
        return (np.array(self.shapes, np.int64), np.array(self.labels, np.int64),
                [np.array(self.near, np.int64).reshape(-1, 2), np.column_stack([repeated, shared])])

    def _times(self) -> np.ndarray:
        """How often its document has each token or its likes."""
        firsts = np.array(self.firsts, np.int64)
        return np.bincount(firsts, minlength=len(firsts))[firsts]

    def carried(self) -> np.ndarray:
        """The nodes' labels, where those without one take that of what they repeat."""
        labels, firsts = np.array(self.labels, np.int64), np.array(self.firsts, np.int64)
        known = np.zeros_like(labels)
        np.maximum.at(known, firsts, labels)
        return np.where(labels > 0, labels, known[firsts])

    def beliefs(self, nodes: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
        """Probability of every label at every token, by loopy message passing.

        ``nodes`` has a log potential per shape and label, ``pairs`` one table
        of log potentials for neighbours and one for distant likes. What speaks
        for a repeated token's label is shared out among its repeats, so that
        saying it often does not make it surer."""
        shapes, labels, (near, same) = self.arrays()
        times = self._times()
        shared = np.zeros(same[:, 1].max() + 1 - len(shapes) if len(same) else 0, np.int64)
        np.maximum.at(shared, same[:, 1] - len(shapes), labels[same[:, 0]])
        own = np.concatenate([nodes[shapes] / times[:, None], np.zeros((len(shared), LABELS))])
        labels = np.concatenate([labels, shared])
        sure = labels > 0
        own[sure] = -1e6
        own[sure, labels[sure]] = 0.0
        ends = np.concatenate([near, same])
        tables = np.concatenate([pairs[0] / times[near].max(axis=1, initial=1)[:, None, None],
                                 np.broadcast_to(pairs[1], (len(same), LABELS, LABELS))])
        # Messages along every link, first to its second end, then to its first.
        source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(ends))
        messages = np.zeros((len(source), LABELS))
        total, step, change = own, 0.5, np.inf
        # Ever smaller steps settle messages that would swing around a loop.
        while len(ends) and step * change > SETTLED:
            out = (total[source] - messages[back])[:, :, None] + tables
            top = out.max(axis=1, keepdims=True)
            new = (top + np.log(np.exp(out - top).sum(axis=1, keepdims=True)))[:, 0]
            new -= new.max(axis=1, keepdims=True)
            change = np.abs(new - messages).max()
            messages += step * (new - messages)
            step *= 0.99
            total = own.copy()
            np.add.at(total, target, messages)
        total = total[:len(shapes)]
        share = np.exp(total - total.max(axis=1, keepdims=True))
        return share / share.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, list[np.ndarray]]:
    """Potentials from all documents: log shares of labels by token shape, and for
    both kinds of link how much speaks for two labels to meet: for neighbours, how
    much more often than by chance they do."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes = np.zeros(SHAPES * LABELS, np.int64)
        pairs = np.zeros(LABELS * LABELS, np.int64)
        for batch in batches:
            graph = Graph()
            for content in batch["text"]:
                if content and ("@" in content or _DIGIT.search(content)):
                    graph.add(0, content, patterns(content))
            shapes, _, links = graph.arrays()
            labels = graph.carried()
            nodes += np.bincount(shapes * LABELS + labels, minlength=len(nodes))
            ends = labels[links[0]]
            pairs += np.bincount(ends[:, 0] * LABELS + ends[:, 1], minlength=len(pairs))
        counts = np.concatenate([nodes, pairs])
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"cell": at, "n": counts[at]})

    rows = (docs.select(F.col(text).alias("text")).mapInPandas(count, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(SHAPES * LABELS + LABELS * LABELS)
    for r in rows:
        counts[r["cell"]] = r["n"]
    nodes = counts[:SHAPES * LABELS].reshape(SHAPES, LABELS) + 0.1
    met = counts[SHAPES * LABELS:].reshape(LABELS, LABELS)
    met = met + met.T + 0.5
    share = met / met.sum()
    near = np.log(share / np.outer(share.sum(axis=0), share.sum(axis=0)))
    return (np.log(np.maximum(nodes / nodes.sum(axis=1, keepdims=True), RARE)),
            [np.clip(near, -NEAR, NEAR), SAME])


_SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id``, ``written`` (spans of the patterns) and ``inferred``
    (spans the random field adds), each by kind and start, as ``kind, start,
    end`` in code points. Inferred spans never overlap written ones. NULL
    texts count as empty; documents without findings give empty arrays.
    """
    nodes, pairs = fit(docs, text)

    def infer(graph: Graph, inferred: list[list]) -> None:
        beliefs = graph.beliefs(nodes, pairs)
        best = beliefs.argmax(axis=1)
        free = np.array(graph.labels) == 0
        for i in np.flatnonzero(free & (best > 0) & (beliefs.max(axis=1) >= CERTAIN)):
            row, start, end = graph.spans[i]
            inferred[row].append((KINDS[best[i] - 1], start, end))

    def find(texts: list[str]) -> tuple[list, list]:
        graph = Graph()
        written, inferred = [], [[] for _ in texts]
        for row, content in enumerate(texts):
            found = patterns(content)
            written.append([(KINDS[k], a, b) for k, a, b in found])
            if "@" in content or _DIGIT.search(content):
                graph.add(row, content, found)
            if len(graph.spans) >= TOGETHER:
                infer(graph, inferred)
                graph = Graph()
        if graph.spans:
            infer(graph, inferred)
        return written, [sorted(x, key=lambda s: (KINDS.index(s[0]), s[1])) for x in inferred]

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return with_text_columns(rows, "text", find, f"written {_SPANS}, inferred {_SPANS}")
