"""Personal data in text: exact patterns, and a skip-chain conditional random field around them.

The patterns give certain spans.  The field labels the other tokens that hold a
digit or an at sign.  Neighbouring tokens share a potential, and so do distant
mentions with the same last digits or the same name part; loopy message passing then
carries a label to repeated mentions that no pattern matches, such as a phone
number written again without its country code.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
MANY = 1e3
KEY_DIGITS = 7
NUMBER_DIGITS = 19
SETTLED = 1e-3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_NOT_NAME = re.compile(r"[^a-z0-9]+")
_LETTER_OR_AT = re.compile(r"[^\W\d_]|@")

Span = tuple[int, int, int]


def _emails(text: str) -> list[Span]:
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append((start, free, 0))
        at = text.find("@", max(free, at + 1))
    return spans


def _luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(d) if i % 2 == 0 else int(doubled[int(d)]) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of every pattern match, by start and then kind.

    Emails; dotted quads with parts up to 255; 14 to 19 digits that pass the
    Luhn check; and international phone numbers of 10 to 15 digits.
    """
    spans = _emails(text)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), m.end(), 1))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), m.end(), 2))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), m.end(), 3))
    return sorted(spans, key=lambda span: (span[0], span[2]))


@dataclass
class Graph:
    """Tokens of a batch of texts with their features, certain labels and edges."""

    places: list[tuple[int, int, int]]
    features: np.ndarray
    known: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _features(token: str, digits: str) -> list[float]:
    n = len(digits)
    return [
        1,
        "@" in token,
        "@" in token and "." in token.partition("@")[2],
        token.startswith("+"),
        token.count(".") == 3,
        "-" in token,
        "(" in token,
        any(c.isalpha() for c in token),
        n <= 2,
        3 <= n <= 4,
        5 <= n <= 9,
        10 <= n <= 13,
        14 <= n <= 19,
        n > 19,
        14 <= n <= 19 and _luhn(digits),
    ]


def _same_end(a: str, b: str) -> int:
    """How many last characters two strings share."""
    return next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))


@dataclass
class Mention:
    """A name or number that ends in the token ``node``; a number may reach back over tokens before it."""

    node: int
    digits: str = ""
    lengths: tuple[int, ...] = (0,)

    def tokens_like(self, other: Mention) -> Iterator[int]:
        """The tokens with at least half of their digits in the end that both numbers share."""
        left = _same_end(self.digits, other.digits)
        for back, length in enumerate(self.lengths):
            if back and (left <= 0 or 2 * left < length):
                return
            yield self.node - back
            left -= length


def _skip_edges(mentions: dict[str, list[Mention]], known: list[int]) -> set[tuple[int, int]]:
    """Edges from one mention of each key to all others: the first in a pattern span, or else the first."""
    edges = set()
    for same in mentions.values():
        if len(same) > 1:
            centre = next((m for m in same if known[m.node] != OTHER), same[0])
            edges |= {(centre.node, node) for m in same if m is not centre for node in m.tokens_like(centre)}
    return edges


def build_graph(texts: list[str], spans: list[list[Span]]) -> Graph:
    """Chain edges join tokens with only white space between them.  Skip edges join the mentions of a
    text that share a key: the last 7 digits of a number, which may be written in several tokens, or
    the name part (5 or more letters and digits)."""
    places, features, known, chain, skip = [], [], [], [], []
    for number, (text, certain) in enumerate(zip(texts, spans)):
        mentions: dict[str, list[Mention]] = {}
        last, next_span = -1, 0
        run, lengths = "", ()
        for m in _TOKEN.finditer(text):
            node, token, digits = len(places), m[0], _NOT_DIGIT.sub("", m[0])
            while next_span < len(certain) and certain[next_span][1] <= m.start():
                next_span += 1
            inside = next_span < len(certain) and certain[next_span][0] < m.end()
            places.append((number, m.start(), m.end()))
            features.append(_features(token, digits))
            known.append(certain[next_span][2] if inside else OTHER)
            joined = last >= 0 and text[last : m.start()].isspace()
            if joined:
                chain.append((node - 1, node))
            last = m.end()
            numeric = not _LETTER_OR_AT.search(token)
            if not (joined and numeric):
                run, lengths = "", ()
            run, lengths = (run + digits)[-NUMBER_DIGITS:], (len(digits), *lengths)[:NUMBER_DIGITS]
            if len(run) >= KEY_DIGITS:
                mentions.setdefault(run[-KEY_DIGITS:], []).append(Mention(node, run, lengths))
            if not numeric:
                run, lengths = "", ()
            name = _NOT_NAME.sub("", token.partition("@")[0].lower())
            if len(name) >= 5:
                mentions.setdefault("name " + name, []).append(Mention(node))
        skip += sorted(_skip_edges(mentions, known))
    edges = (np.array(e, dtype=np.int64).reshape(-1, 2) for e in (chain, skip))
    return Graph(places, np.array(features, float).reshape(len(places), len(_features("", ""))), np.array(known, dtype=int), *edges)


@dataclass(frozen=True)
class SkipChainField:
    """Weights of token features and of label pairs on chain and skip edges."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def chances(self, graph: Graph, rounds: int = 1_000) -> np.ndarray:
        """Label probabilities of every token by loopy sum-product message passing.

        Tokens inside a pattern span are held at that span's kind.  Each message
        is sent again until it settles; ``rounds`` ends those that never do.
        """
        nodes = graph.features @ self.unary
        certain = graph.known != OTHER
        nodes[certain] = -MANY
        nodes[certain, graph.known[certain]] = 0
        source = np.concatenate([graph.chain, graph.skip, graph.chain[:, ::-1], graph.skip[:, ::-1]])
        potentials = [np.exp(w) for w in (self.chain, self.skip, self.chain.T, self.skip.T)]
        kinds_end = np.cumsum([len(graph.chain), len(graph.skip), len(graph.chain)])
        half = len(source) // 2
        back = np.concatenate([np.arange(half, 2 * half), np.arange(half)])
        messages = np.zeros((len(source), OTHER + 1))
        live = np.arange(len(source))
        for _ in range(rounds):
            if not len(live):
                break
            told = nodes[source[live, 0]] - messages[back[live]]
            told = np.exp(told - told.max(axis=1, keepdims=True))
            parts = np.split(told, np.searchsorted(live, kinds_end))
            sent = np.log(np.concatenate([part @ potential for part, potential in zip(parts, potentials)]))
            step = (sent - sent.max(axis=1, keepdims=True) - messages[live]) / 2
            messages[live] += step
            np.add.at(nodes, source[live, 1], step)
            # Only a message that still moves, or leaves a token that one has just reached, can change.
            moving = live[np.abs(step).max(axis=1) > SETTLED]
            reached = np.zeros(len(nodes), dtype=bool)
            reached[source[moving, 1]] = True
            changed = reached[source[:, 0]]
            changed[moving] = True
            live = np.flatnonzero(changed)
        raised = np.exp(nodes - nodes.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)


def fit_field(texts: list[str], epochs: int = 600, rate: float = 1.0, penalty: float = 1e-3, seed: int = 1) -> SkipChainField:
    """Train on the patterns' own labels by pseudo-likelihood.

    Each epoch hides the features of half of the tokens, so the field also
    learns what its neighbours and repetitions say about a token.
    """
    graph = build_graph(texts, [pattern_spans(text) for text in texts])
    labels = OTHER + 1
    one_hot = np.eye(labels)[graph.known]
    weights = [np.zeros((graph.features.shape[1], labels)), np.zeros((labels, labels)), np.zeros((labels, labels))]
    random = np.random.default_rng(seed)
    count = max(1, len(one_hot))
    for _ in range(epochs if len(one_hot) else 0):
        seen = graph.features * (random.random(len(one_hot)) > 0.5)[:, None]
        scores = seen @ weights[0]
        for edges, w in ((graph.chain, weights[1]), (graph.skip, weights[2])):
            np.add.at(scores, edges[:, 1], one_hot[edges[:, 0]] @ w)
            np.add.at(scores, edges[:, 0], one_hot[edges[:, 1]] @ w.T)
        raised = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = one_hot - raised / raised.sum(axis=1, keepdims=True)
        steps = [seen.T @ error / count]
        for edges in (graph.chain, graph.skip):
            left, right = edges.T
            steps.append((one_hot[left].T @ error[right] + error[left].T @ one_hot[right]) / max(1, len(edges)))
        # Repetitions have one weight for equal labels and one for different ones, whatever the kind.
        same = np.eye(labels, dtype=bool)
        steps[2] = np.where(same, steps[2][same].mean(), steps[2][~same].mean())
        for w, step, speed in zip(weights, steps, (rate, 4 * rate, 4 * rate)):
            w += speed * (step - penalty * w)
    return SkipChainField(*weights)


def train_field(docs: DataFrame, sample_rows: int = 5_000, max_chars: int = 20_000) -> SkipChainField:
    """Fit on at most ``sample_rows`` different texts that hold a digit or an at sign, picked by a hash of the text.

    Texts over ``max_chars`` characters are not picked.  A first cut by hash leaves little more
    than the texts needed, so what reaches the driver does not grow with the corpus.
    """
    texts = docs.select("text").where(F.col("text").rlike("[0-9@]") & (F.length("text") <= max_chars))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    # Copies share their place, so the cut is set by the number of different texts.
    different = texts.agg(F.approx_count_distinct(F.xxhash64("text"), 0.02)).first()[0]
    texts = texts.where(place * F.lit(different) <= 1.2 * sample_rows).distinct()
    return fit_field([row.text for row in texts.orderBy(F.xxhash64("text"), "text").limit(sample_rows).collect()])


def find_spans(texts: list[str], field: SkipChainField, least: float = 0.7) -> list[list[tuple[int, int, int, bool]]]:
    """Per text ``(start, end, kind, certain)``: all pattern spans, and what the field adds to them."""
    certain = [pattern_spans(text) for text in texts]
    found = [[(*span, True) for span in spans] for spans in certain]
    graph = build_graph(texts, certain)
    if not len(graph.places):
        return found
    chances = field.chances(graph)
    kinds = np.where(chances.max(axis=1) >= least, chances.argmax(axis=1), OTHER)
    joined = np.zeros(len(kinds), dtype=bool)
    joined[graph.chain[:, 1]] = True
    added: list[list[int]] = []
    for node in np.flatnonzero((kinds != OTHER) & (graph.known == OTHER)).tolist():
        number, start, end = graph.places[node]
        if added and joined[node] and added[-1][4] == node - 1 and added[-1][3] == kinds[node]:
            added[-1][2], added[-1][4] = end, node
        else:
            added.append([number, start, end, int(kinds[node]), node])
    for number, start, end, kind, _ in added:
        while not (texts[number][end - 1].isalnum() or end - start == 1):
            end -= 1
        while not (texts[number][start].isalnum() or texts[number][start] in "+(" or end - start == 1):
            start += 1
        found[number].append((start, end, kind, False))
    return [sorted(spans, key=lambda span: (span[0], span[2], span[1])) for spans in found]


def personal_spans(field: SkipChainField) -> Callable[[str | Column], Column]:
    """A column function from text to its spans ``kind, start, end, certain``, by start and then kind.

    Positions count code points and ``end`` is exclusive.  A null text has no spans.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, certain: boolean>>")
    def spans(text: pd.Series) -> pd.Series:
        found = find_spans([t or "" for t in text], field)
        return pd.Series([[{"kind": KINDS[k], "start": s, "end": e, "certain": c} for s, e, k, c in one] for one in found])

    return spans


def redact(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redacted(field: SkipChainField) -> Callable[[str | Column], Column]:
    """A column function that replaces personal data in a text; null stays null."""

    @F.pandas_udf("string")
    def clean(text: pd.Series) -> pd.Series:
        found = find_spans([t or "" for t in text], field)
        return pd.Series([t if t is None else redact(t, spans) for t, spans in zip(text, found)], dtype=object)

    return clean
