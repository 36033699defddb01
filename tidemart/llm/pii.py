"""Personal data: exact patterns, and further spans found by weak supervision.

Four exact patterns give the base spans: e-mail and IP addresses, card numbers that pass Luhn's check, and
international phone numbers. Much personal data is written in other ways, such as "jo (at) example.org" or a phone
number without its country. Looser patterns collect such candidates, and simple labelers vote on each:

- the exact patterns;
- a gazetteer of top-level domains, card prefixes and calling codes;
- the words in front, such as "call" or "invoice";
- the shape of the number or address.

Labelers may abstain. How reliable each one is comes from expectation-maximisation over how often each
combination of votes occurs; no labelled data is needed. The estimates then train a span classifier (logistic
regression on the candidate's features), which decides on the candidates outside the base spans.

Only combinations of votes and features are counted, so what reaches the driver doesn't grow with the corpus. NULL and
empty texts have no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import documents, stored

KINDS = ("email", "ip", "card", "phone")
#: Patterns of addresses start at their sign; ``_around_signs`` adds the name in front, so long runs are read once.
BASE = {
    "email": re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = {
    "email": re.compile(r"(?:\(at\)|\[at\]) ?[\w-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]++)+", re.I),
    "phone": re.compile(r"(?<![\w.+-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){2,4}(?![\w-])"),
}
#: A sign, and the name in front of it, read backwards.
SIGNS = {"exact": re.compile("@"), "loose": re.compile(r"\(at\)|\[at\]", re.I)}
NAMES = {"exact": re.compile(r"[A-Za-z0-9._%+-]+"), "loose": re.compile(r" ?[\w.+-]+")}
TOP_DOMAINS = frozenset("com org net edu gov info io de fr es it uk eu nl ch at be pl se us ca au jp in br".split())
CALLING_CODES = ("1", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "46", "47", "48", "49", "52", "55", "61", "81", "86", "91")
CARD_STARTS = ("34", "35", "36", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
POINTS_TO = frozenset("call phone tel telephone mobile cell fax contact reach mail email e-mail write card visa ip host address".split())
POINTS_AWAY = frozenset("version order invoice isbn section page figure table number id no item line date total".split())
LABELERS = ("pattern", "gazetteer", "context", "shape")
#: A candidate outside the base spans needs this probability.
LEAST_PROBABILITY = 0.9
_SPAN = "struct<kind:int,start:int,end:int,base:boolean,votes:string,features:string>"


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text) if kind in ("card", "phone") else ""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in text.split("."))
    return {"email": True, "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def _around_signs(text: str, way: str) -> Iterator[tuple[int, int]]:
    """(start, end) of addresses: a name, a sign and a domain, leftmost first and without overlaps."""
    free = 0
    for sign in SIGNS[way].finditer(text):
        name = NAMES[way].match(text[free : sign.start()][::-1])
        domain = name and (BASE if way == "exact" else LOOSE)["email"].match(text, sign.start())
        free = domain.end() if domain else sign.end()  # names can't hold signs
        if domain:
            yield sign.start() - name.end(), domain.end()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the exact patterns' matches, in code points."""
    found = [("email", a, b) for a, b in _around_signs(text, "exact")]
    if re.search("[0-9]", text):
        kinds = [k for k in KINDS[1:] if "+" in text or k != "phone"]
        found += [(k, *m.span()) for k in kinds for m in BASE[k].finditer(text) if _valid(k, m[0])]
    return found


def _votes(kind: str, text: str, base: bool, before: str) -> tuple[str, str]:
    """The labelers' votes (1 personal, 0 not, - abstain) and the classifier's features, as characters."""
    digits, words = re.sub("[^0-9]", "", text), set(re.findall(r"[a-z-]+", before.lower()))
    known = {
        "email": lambda: re.split(r"\W+", text.rstrip(")]").lower())[-1] in TOP_DOMAINS,
        "ip": lambda: not text.startswith(("0.", "255.")),
        "card": lambda: digits.startswith(CARD_STARTS),
        "phone": lambda: digits.startswith(CALLING_CODES) if "+" in text else None,
    }[kind]()
    shape = {"email": 6 <= len(text) <= 64, "ip": len(text) >= 7, "card": len(digits) in (16, 19), "phone": 10 <= len(digits) <= 13}[kind]
    context = 1 if words & POINTS_TO else 0 if words & POINTS_AWAY else None
    votes = (1 if base else None, known, context, shape)
    features = (known, words & POINTS_TO, words & POINTS_AWAY, shape, "(" in text)
    return "".join("-" if v is None else str(int(v)) for v in votes), "".join(str(int(bool(f))) for f in features)


def candidates(text: str | None) -> list[tuple[int, int, int, bool, str, str]]:
    """Every span that a pattern finds, exact ones first: (kind, start, end, base, votes, features)."""
    text = text or ""
    found = [(*s, True) for s in base_spans(text)]
    taken = sorted((a, b) for _, a, b, _ in found)
    starts, ends = [a for a, _ in taken], [*accumulate((b for _, b in taken), max)]
    spans = [("email", *s) for s in _around_signs(text, "loose")] + [("phone", *m.span()) for m in LOOSE["phone"].finditer(text)]
    for kind, a, b in spans:
        before = bisect_left(starts, b)  # exact spans that start before this one ends
        if not before or ends[before - 1] <= a:
            found.append((kind, a, b, False))
    return [(KINDS.index(k), a, b, base, *_votes(k, text[a:b], base, text[max(0, a - 24) : a])) for k, a, b, base in found]


def labeler_reliabilities(votes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for a two-class model with independent labelers. ``votes`` has a row for each
    combination (1, 0, -1 abstains). Returns each combination's probability of being personal, and how often each
    labeler votes 1 on either class."""
    personal = np.where(votes == 1, 1.0, 0).sum(1) / np.maximum((votes >= 0).sum(1), 1) * 0.8 + 0.1
    rates = np.full((2, votes.shape[1]), 0.5)
    for _ in range(100):
        weights = np.stack([1 - personal, personal]) * counts
        yes, cast = weights @ (votes == 1), weights @ (votes >= 0)
        rates = (yes + np.array([[1.0], [4.0]])) / (cast + 5.0)  # labelers are taken to be better than chance
        prior = (weights.sum(1) + 1) / (weights.sum() + 2)
        odds = np.log(prior)[:, None] + np.log(rates) @ (votes == 1).T + np.log(1 - rates) @ (votes == 0).T
        updated = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
        if np.abs(updated - personal).max() < 1e-6:
            break
        personal = updated
    return personal, rates


def train_classifier(features: np.ndarray, personal: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression with a ridge on probabilistic labels, by Newton's method; the last weight is the bias."""
    x, share = np.hstack([features, np.ones((len(features), 1))]), counts / max(counts.sum(), 1)
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x.T * (share * p * (1 - p))) @ x + ridge, x.T @ (share * (personal - p)) - ridge @ weights)
        weights = weights + np.clip(step, -5, 5)
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id and spans, an array of (kind, start, end, base) ordered by kind and
    start. Offsets count code points; ends are exclusive."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "start", "end", "base", "votes", "features"]
        kinds = pa.struct([*zip(names, [pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.string(), pa.string()])])
        for batch in batches:
            spans = [[dict(zip(names, span)) for span in candidates(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(kinds))], ["doc_id", "spans"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, f"doc_id long, spans array<{_SPAN}>")
    found = stored(found, "pii-candidates")
    kinds = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.features").count().collect()  # some hundred rows
    accepted = []
    for kind in sorted({r["kind"] for r in kinds}):
        rows = [r for r in kinds if r["kind"] == kind]
        votes = np.array([[{"1": 1, "0": 0, "-": -1}[v] for v in r["votes"]] for r in rows])
        features = np.array([[int(f) for f in r["features"]] for r in rows], float)
        counts = np.array([r["count"] for r in rows], float)
        weights = train_classifier(features, labeler_reliabilities(votes, counts)[0], counts)
        scores = 1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1])))
        accepted += [f"{kind}:{r['features']}" for r, score in zip(rows, scores) if score >= LEAST_PROBABILITY]
    accepted = F.array(*map(F.lit, sorted(set(accepted)))).cast("array<string>")

    def stays(s):
        return s["base"] | F.array_contains(accepted, F.concat_ws(":", s["kind"].cast("string"), s["features"]))

    ordered = F.array_sort(F.transform(F.filter("spans", stays), lambda s: F.struct(s["kind"], s["start"], s["end"], s["base"])))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(ordered, lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))
    return found.select("doc_id", named.alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the exact patterns' matches in every document, their digest, and all spans."""
    found = find_personal_data(documents(spark, folder))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
