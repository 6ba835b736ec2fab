"""Personal data in texts: exact rules, and boosted trees that judge further candidates.

Addresses and numbers in their full format are found by rule. Generators of high recall propose more spans, which
may overlap: any run of digits with separators, anything around an ``@``. Gradient-boosted trees judge these by
format and context. They learn from the candidates in all texts, of which those that meet a rule are positive and the
others negative. Candidates of equal format and context are counted together on the cluster, so the trees are fitted to
a short table of counts. A threshold for each kind, set on a third of the texts that is not learned from, admits only
spans that are almost surely personal.

Numbers side by side look like one long run of digits. The parts of a run that meet a rule by themselves are proposed as
well, and admitted if the trees find them as likely as nearly all spans that meet the rule on their own.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tables import in_small_batches, read_table

KINDS = ["email", "ip", "card", "phone"]
PRECISION = 0.98
#: The fewest candidates, or true ones among them, that a threshold is set on.
LEAST_EXAMPLES = 20
#: The share of the spans that meet a rule which the trees may find less likely than an admitted part of a run.
UNUSUAL = 0.02

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]++")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can start inside a run of digits, so the possessive forms find the same spans in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NEAR_EMAIL = re.compile(r"[^\s@<>\"']{1,64}@[^\s@<>\"']{1,255}")
DIGITS = re.compile(r"[0-9]++")
NEAR_NUMBER = re.compile(r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9])++")

Span = tuple[int, str, int]


def luhn(digits: str) -> bool:
    """Whether the check digit holds: from the right, every second digit is doubled."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> list[Span]:
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        # The local part is the run of its characters that ends here, after the last address.
        start = at
        while start > free and LOCAL_PART.match(text, start - 1, start):
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            free = match.end()
            found.append((start, "email", free))
        at = text.find("@", max(at + 1, free))
    return found


def base_spans(text: str) -> list[Span]:
    """Every span that meets a rule, as ``(start, kind, end)`` in order of start and kind."""
    found = emails(text)
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((match.start(), "ip", match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = only_digits(match[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), "card", match.end()))
    for match in PHONE.finditer(text):
        if 10 <= len(only_digits(match[0])) <= 15:
            found.append((match.start(), "phone", match.end()))
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def candidates(text: str) -> list[Span]:
    """Spans that might be personal data, each with the kind that it would be."""
    found = [(m.start(), "email", m.end()) for m in NEAR_EMAIL.finditer(text)] if "@" in text else []
    for match in NEAR_NUMBER.finditer(text):
        start, end = match.span()
        if end - start < 7:
            continue
        count = len(only_digits(match[0]))
        if match[0].count(".") == 3 and count <= 12:
            found.append((start, "ip", end))
        if 7 <= count <= 15:
            found.append((start, "phone", end))
        if 12 <= count <= 19:
            found.append((start, "card", end))
    return found


def inner_spans(text: str) -> list[Span]:
    """Parts of runs of digits, from one separator to another, that meet the rule for a card or phone by themselves."""
    found = []
    for run in NEAR_NUMBER.finditer(text):
        groups = [m.span() for m in DIGITS.finditer(text, *run.span())] if run.end() - run.start() > 10 else []
        for i, (start, _) in enumerate(groups):
            phone = i == 0 and text[run.start()] == "+"
            count = 0
            for first, end in groups[i:]:
                count += end - first
                if count > 19:
                    break
                if phone and 10 <= count <= 15 and end < run.end():
                    found.append((run.start(), "phone", end))
                if count >= 14 and len(groups) > 1 and CARD.fullmatch(text, start, end) and luhn(only_digits(text[start:end])):
                    found.append((start, "card", end))
    return found


def features(text: str, span: Span) -> list[int]:
    """Format and context of a candidate as small integers."""
    start, kind, end = span
    own = text[start:end]
    groups = re.findall(r"[0-9]+", own)
    around = [text[start - 1:start], text[end:end + 1]]
    return [int(value) for value in (
        KINDS.index(kind), min(end - start, 60), min(sum(map(len, groups)), 30), min(len(groups), 9),
        max((min(len(g), 20) for g in groups), default=0), own.startswith("+"), own.count("(") + own.count(")"),
        own.count("."), own.count("-"), own.count(" "), sum(int(g[-4:]) > 255 for g in groups[:4]),
        own.rpartition("@")[2].count("."), min(sum(map(str.isalpha, own)), 40), own[-1:].isalnum(),
        *(0 if not c else 1 if c.isspace() else 2 if c.isalnum() else 3 for c in around),
        *(c in ("/", "=", "#", "_") for c in around),
    )]


class Covered:
    """The stretches of a text that spans cover, apart and in order, so that a lookup costs the same in texts of any length."""

    def __init__(self, spans: list[Span] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, _, end in sorted(spans, key=lambda s: s[0]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[2])
        return before > 0 and self.ends[before - 1] > span[0]

    def add(self, span: Span) -> None:
        """Cover a span that touches no other."""
        at = bisect_left(self.starts, span[0])
        self.starts.insert(at, span[0])
        self.ends.insert(at, span[2])


@dataclass
class BoostedTrees:
    """Boosted trees of equal depth over small integers, for a yes or no."""

    depth: int = 3
    rate: float = 0.3
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 30) -> BoostedTrees:
        """Learn from distinct rows ``x``, each with the number of its negative and positive examples in ``y``."""
        no, yes = y.T
        self.start = float(np.log((yes.sum() + 1) / (no.sum() + 1)))
        score = np.full(len(x), self.start)
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = yes - (no + yes) * chance, (no + yes) * chance * (1 - chance)
            inner = (1 << self.depth) - 1
            column, limit, node = np.zeros(inner, int), np.full(inner, 255), np.zeros(len(x), int)
            for at in range(inner):
                rows = np.flatnonzero(node == at)
                column[at], limit[at] = self._cut(x[rows], slope[rows], bend[rows])
                node[rows] = 2 * at + 1 + (x[rows, column[at]] > limit[at])
            leaf = node - inner
            size = 1 << self.depth
            value = self.rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, bend, size) + 1)
            self.trees.append((column, limit, value))
            score += value[leaf]
        return self

    @staticmethod
    def _cut(x: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, int]:
        """The column and value whose split gains most; the value 255 leaves the rows together."""
        best = (1e-6, 0, 255)
        whole = slope.sum() ** 2 / (bend.sum() + 1)
        for column in range(x.shape[1]):
            left, weight = (np.cumsum(np.bincount(x[:, column], w, 64)) for w in (slope, bend))
            gain = left**2 / (weight + 1) + (slope.sum() - left) ** 2 / (bend.sum() - weight + 1) - whole
            best = max(best, (float(gain.max()), column, int(gain.argmax())))
        return best[1:]

    def predict(self, x: np.ndarray) -> np.ndarray:
        score, rows = np.full(len(x), self.start), np.arange(len(x))
        for column, limit, value in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, column[node]] > limit[node])
            score += value[node - len(column)]
        return 1 / (1 + np.exp(-score))


@dataclass
class Judge:
    trees: BoostedTrees
    thresholds: list[float]  # by kind; over one admits nothing
    usual: list[float]  # by kind, for parts of runs

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Judge:
        """Learn from distinct rows ``x`` and set the thresholds.

        ``y`` has the number of negative and positive examples of each row to learn from, then those for the thresholds.
        """
        trees = BoostedTrees().fit(x, y[:, :2]) if len(x) else BoostedTrees()
        thresholds, usual = [], []
        for kind in range(len(KINDS)):
            own = (x[:, 0] == kind) & (y[:, 2:].sum(axis=1) > 0)
            chance, at = np.unique(trees.predict(x[own]), return_inverse=True)
            no, yes = (np.bincount(at, n, len(chance)) for n in y[own, 2:].T)
            # From the likeliest on, all that a threshold at each chance would admit.
            right, found = np.cumsum(yes[::-1])[::-1], np.cumsum((no + yes)[::-1])[::-1]
            good = chance[(found >= LEAST_EXAMPLES) & (right >= PRECISION * found)]
            thresholds.append(float(good[0]) if len(good) else 2.0)
            # With few examples the rule decides alone.
            below = int(UNUSUAL * (yes.sum() - 1))
            usual.append(float(chance[np.searchsorted(np.cumsum(yes), below, "right")]) if yes.sum() >= LEAST_EXAMPLES else 0.0)
        return cls(trees, thresholds, usual)

    def admitted(self, texts: list[str], found: list[list[Span]]) -> list[list[Span]]:
        """For each text the candidates that pass and touch none of the spans ``found`` so far."""
        covered = [Covered(spans) for spans in found]
        asked = [(i, s, limits) for i, text in enumerate(texts)
                 for spans, limits in ((candidates(text), self.thresholds), (inner_spans(text), self.usual)) for s in spans
                 if not covered[i].touches(s)]
        more: list[list[Span]] = [[] for _ in texts]
        if asked:
            x = np.array([features(texts[i], s) for i, s, _ in asked], int)
            chance = self.trees.predict(x)
            sure = chance >= np.array([limits[kind] for (_, _, limits), kind in zip(asked, x[:, 0])])
            for k in sorted(np.flatnonzero(sure), key=lambda k: -chance[k]):
                i, span, _ = asked[k]
                if not covered[i].touches(span):
                    more[i].append(span)
                    covered[i].add(span)
        return more


def count_examples(docs: DataFrame) -> DataFrame:
    """Candidates in all texts by their ``features``, with the columns ``no, yes, held_no, held_yes``.

    These count the candidates that meet no rule and those that do, the last two in a third of the texts, chosen by a hash.
    """

    def examples(batches):
        for batch in batches:
            found: Counter = Counter()
            for text, held in zip(batch["text"], batch["held"]):
                exact = set(base_spans(text))
                covered = Covered(exact)
                found.update((*features(text, c), 2 * held + (c in exact)) for c in candidates(text)
                             if c in exact or not covered.touches(c))
            yield pd.DataFrame({"features": [key[:-1] for key in found], "side": [key[-1] for key in found],
                                "n": list(found.values())}, dtype=object)

    texts = in_small_batches(docs).where(F.col("text").rlike("[0-9@]")).select(
        "text", (F.pmod(F.xxhash64("text"), F.lit(3)) == 2).cast("int").alias("held"))
    count = lambda side, name: F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0)).alias(name)
    return texts.mapInPandas(examples, "features array<int>, side int, n long").groupBy("features").agg(
        *(count(side, name) for side, name in enumerate(["no", "yes", "held_no", "held_yes"])))


def train(docs: DataFrame) -> Judge:
    """Fit on the candidates in all texts. Each feature has few values, so distinct rows are few beside the candidates."""
    found = count_examples(docs).toArrow()
    x = found["features"].combine_chunks().flatten().to_numpy().astype(int).reshape(len(found), -1 if len(found) else 1)
    y = np.stack([found[name].to_numpy() for name in found.column_names[1:]], axis=1).astype(float)
    order = np.lexsort(x.T)
    return Judge.fit(x[order], y[order])


def personal_spans(spark: SparkSession, judge: Judge, text: str = "text") -> Column:
    """A column ``base, spans``: arrays of ``start, kind, end`` in code points, end exclusive."""
    shared = spark.sparkContext.broadcast(judge)
    kind = "array<struct<start:int,kind:string,end:int>>"

    @F.pandas_udf(f"base {kind}, spans {kind}")
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        base = [base_spans(t) for t in texts]
        more = shared.value.admitted(texts, base)
        rows = lambda spans: [{"start": s, "kind": k, "end": e} for s, k, e in spans]
        return pd.DataFrame({"base": [rows(b) for b in base], "spans": [rows(in_order(b + m)) for b, m in zip(base, more)]})

    return find(text)


def span_text(spans: str) -> Column:
    """``kind:start:end`` for each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, the number of spans that meet each rule (``n_email, n_ip, n_card, n_phone``), a digest of
    those spans (``base_sha256``) and all ``spans``, which include what the trees admit. A null text counts as
    empty, an empty table gives an empty result, and other columns are ignored.
    """
    found = docs.select("doc_id", personal_spans(docs.sparkSession, train(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(span_text("found.base"), 256).alias("base_sha256"),
        span_text("found.spans").alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_table(spark, folder, "documents"))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each run of overlapping spans replaced by the kind of the first, as in ``[EMAIL]``."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; texts without any stay as they are.

    ``n_chars`` follows the new text where a text has changed. A null text stays null, and an empty table stays empty.
    """
    shared = spark.sparkContext.broadcast(train(docs))

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        known = [t or "" for t in texts]
        base = [base_spans(t) for t in known]
        more = shared.value.admitted(known, base)
        return pd.Series([None if t is None else redacted(t, in_order(b + m)) for t, b, m in zip(texts, base, more)], dtype=object)

    new = "_clean"
    while new in map(str.lower, docs.columns):
        new += "_"
    clean = docs.withColumn(new, redact("text"))
    if "n_chars" in docs.columns:
        changed = ~F.col("text").eqNullSafe(F.col(new))
        clean = clean.withColumn("n_chars", F.when(changed, F.length(new).cast("long")).otherwise(F.col("n_chars")))
    return clean.withColumn("text", F.col(new)).select(*docs.columns)
