"""Find personal data by weak supervision, in SQL functions alone.

Four kinds have an exact definition (e-mail and IP addresses, card and phone
numbers) and are always reported. Other candidates (numbers of people or
telephones without a country code, names with a title, keys and other secrets)
are reported if a classifier accepts them. It has no labelled data: a pattern, a gazetteer and
the words before a candidate vote on it, expectation-maximisation estimates how
reliable each voter is, and the classifier is fitted on the resulting odds.

Votes are counted per combination, of which there are a few hundred at most, so
the estimation runs on counts over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.llm.common import read, stored

# The patterns match what the definitions below match, but never look at a
# character more often than a few times.
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip    four numbers of at most 255, joined by dots
#   card  14 to 19 digits, single blanks or hyphens between, Luhn's sum right
#   phone a plus and 10 to 15 digits, blanks, dots, hyphens and brackets between
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9]){9,14}(?![ ().-]*+[0-9])",
}
VALID_IP = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# Candidates of the further kinds. But for secrets, which may have a number inside, they can't overlap one of the kinds above.
_ALONE, _ENDS = r"(?<![0-9+][ ().-]{0,3})(?<![A-Za-z0-9@._%+-])", r"(?![ .-]?[0-9])(?![A-Za-z0-9._%+-]*@)"
FURTHER = {
    "person_number": _ALONE + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _ENDS,
    "local_phone": _ALONE + r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}" + _ENDS,
    "name": r"(?<![A-Za-z0-9@._%+-])(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? [A-Z][a-z]{1,30}(?: [A-Z][a-z]{1,30})?"
            r"(?![A-Za-z0-9._%+-]*@)",
    "secret": r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]*+[0-9])(?=[0-9_/+=-]*+[A-Za-z])[A-Za-z0-9_/+=-]{20,200}+(?![A-Za-z0-9_/+=.%-]*@)",
}
KINDS = [*BASE, *FURTHER]

# The gazetteer: first names, for a person's data, and services and files that secrets belong to.
FIRST_NAMES = ["Anna", "Carlos", "David", "Elena", "Emma", "Hans", "Jean", "John", "Jose", "Juan", "Laura", "Luis",
               "Maria", "Marie", "Mary", "Michael", "Paul", "Peter", "Pierre", "Robert", "Sarah", "Thomas"]
SERVICES = ["access", "api", "auth", "authorization", "bearer", "client", "config", "database", "env", "export", "login", "session", "token"]
# Words before a candidate that speak for and against it.
FOR = r"(?i)\b(call|phone|tel|mobile|fax|contact|ssn|social security|born|name|dear|signed|regards|patient|client)\b"
AGAINST = r"(?i)\b(order|invoice|part|item|version|isbn|page|figure|serial|model|total)\b"
SECRET_FOR = r"(?i)(token|secret|key|password|passwd|credentials?)['\"]?\s*(is|[:=])\s*['\"]?$"
SECRET_AGAINST = r"(?i)\b(commit|checksum|digest|etag|hash|md5|sha-?[0-9]*|uuid|version|https?:\S*)\W*$"
VOTERS = ("pattern", "gazetteer", "context")
BLOCK = 200  # matches whose places are added up at once


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Every match with its place in code points and up to 40 characters before it.

    Places add up the lengths of what lies before. As SQL functions copy an
    array to extend it, that is done in blocks, and then for the blocks.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,found:string,before:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(F.coalesce(x["found"], F.lit("")))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["found"].alias("found"),
                        F.right(x["before"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), F.when(x["found"].isNull(), state["out"]).otherwise(
            F.concat(state["out"], F.array(span))).alias("out"))

    def blocks(all_pieces: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(all_pieces), F.lit(BLOCK))
        return F.transform(first, lambda i: F.aggregate(
            F.slice(all_pieces, i, F.lit(BLOCK)), F.struct(F.lit(0).alias("at"), empty.alias("out")), step))

    def joined(found: Column) -> Column:
        starts = F.aggregate(found, F.array(F.lit(0)), lambda at, b: F.concat(at, F.array(F.element_at(at, -1) + b["at"])))
        return _with(starts, lambda at: F.flatten(F.transform(found, lambda b, i: F.transform(b["out"], lambda x: x.withField(
            "start", x["start"] + at[i]).withField("end", x["end"] + at[i])))))

    return F.when(text.rlike(pattern), _with(_with(pieces, blocks), joined)).otherwise(empty)


def _luhn(found: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(found, "[^0-9]", "")), "")
    doubled = F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _votes(x: Column) -> Column:
    """A candidate's kind and place, its votes (1 for, -1 against, 0 none) and its shape."""
    found, kind = x["found"], x["kind"]
    pattern = F.when(kind == "person_number", F.when(found.rlike("^(000|666|9..)|-00-|-0000$"), -1).otherwise(1)) \
        .when(kind == "local_phone", F.when(found.rlike(r"^\(?[01]"), -1).otherwise(1)) \
        .when(kind == "secret", F.when(found.rlike(r"^[^/]*([0-9]+[A-Za-z]+){3}[^/]*$"), 1).otherwise(-1)) \
        .otherwise(F.when(found.rlike(r"\. |[a-z] [A-Z]"), 1).otherwise(-1))
    secret, near = kind == "secret", F.concat(x["before"], found)
    gazetteer = F.when(F.when(secret, x["before"].rlike(r"(?i)\b(" + "|".join(SERVICES) + r")(\b|_)")).otherwise(
        near.rlike(r"\b(" + "|".join(FIRST_NAMES) + r")\b")), 1).otherwise(0)
    context = F.when(F.when(secret, x["before"].rlike(SECRET_FOR)).otherwise(x["before"].rlike(FOR)), 1).when(
        F.when(secret, x["before"].rlike(SECRET_AGAINST)).otherwise(x["before"].rlike(AGAINST)), -1).otherwise(0)
    shape = F.concat_ws(" ", kind, F.when(found.rlike(r"[(.]"), "marked").otherwise("plain"),
                        F.when(F.length(found) > 12, "long").otherwise("short"), context.cast("string"))
    return F.struct(kind.alias("kind"), x["start"].alias("start"), x["end"].alias("end"), pattern.alias("pattern"),
                    gazetteer.alias("gazetteer"), context.alias("context"), shape.alias("shape"))


def reliabilities(votes: dict[tuple[int, ...], int], steps: int = 50) -> tuple[list[tuple[float, float]], dict]:
    """By expectation-maximisation: how often each voter is for a true and for a false candidate.

    ``votes`` counts the combinations of votes. Also returns the probability of
    being true for each combination. Voters without an opinion don't count.
    """
    n = len(next(iter(votes), ()))
    rate, share = [(0.8, 0.2)] * n, 0.5
    odds: dict[tuple[int, ...], float] = {}
    for _ in range(steps):
        for combination in votes:
            true, false = share, 1 - share
            for v, (a, b) in zip(combination, rate):
                true *= {1: a, -1: 1 - a, 0: 1}[v]
                false *= {1: b, -1: 1 - b, 0: 1}[v]
            odds[combination] = true / (true + false)
        total = sum(votes.values()) or 1
        share = (1 + sum(c * odds[x] for x, c in votes.items())) / (2 + total)
        for i in range(n):
            spoke = [(x[i], c, odds[x]) for x, c in votes.items() if x[i]]
            for_true = sum(c * p for v, c, p in spoke if v > 0), sum(c * p for _, c, p in spoke)
            for_false = sum(c * (1 - p) for v, c, p in spoke if v > 0), sum(c * (1 - p) for _, c, p in spoke)
            # Four made-up votes keep each voter better than chance until data say otherwise.
            rate[i] = ((3.2 + for_true[0]) / (4 + for_true[1]), (0.8 + for_false[0]) / (4 + for_false[1]))
    return rate, odds


def fit_shapes(rows: list[tuple[str, float, int]], steps: int = 300) -> dict[str, float]:
    """Logistic regression of soft labels on the words of a shape; probability by shape.

    ``rows`` are (shape, probability of being true, count).
    """
    weight: dict[str, float] = {w: 0.0 for shape, _, _ in rows for w in enumerate(shape.split())}
    total = sum(c for _, _, c in rows) or 1

    def p(shape: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(weight[w] for w in enumerate(shape.split()))))))

    for _ in range(steps):
        slope = dict.fromkeys(weight, 0.0)
        for shape, label, c in rows:
            error = (label - p(shape)) * c / total
            for w in enumerate(shape.split()):
                slope[w] += error
        for w, s in slope.items():
            weight[w] += 2 * s - 1e-4 * weight[w]
    return {shape: p(shape) for shape, _, _ in rows}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per document.

    Returns ``doc_id``, ``base`` and ``further``, arrays of (start, rank, kind,
    end) sorted by place; places are code points, the end is exclusive, the rank
    is the kind's in KINDS. Null and empty texts have no spans. Each row is
    answered on its own, repeated or without ``doc_id`` alike; other columns are
    ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = {k: _spans(text, k, p) for k, p in BASE.items()}
    base["ip"] = F.filter(base["ip"], lambda x: x["found"].rlike(VALID_IP))
    base["card"] = F.filter(base["card"], lambda x: _luhn(x["found"]))
    further = F.concat(*(_spans(text, k, p) for k, p in FURTHER.items()))
    found = stored(docs.select(
        F.col("doc_id").cast("long"),
        F.transform(F.concat(*base.values()), lambda x: x.dropFields("found", "before")).alias("base"),
        F.transform(further, _votes).alias("further")), "candidates")
    counts = (found.where(F.size("further") > 0).select(F.explode("further").alias("x"))
              .groupBy(*[F.col(f"x.{v}") for v in (*VOTERS, "shape")]).count().collect())
    votes: dict[tuple[int, ...], int] = {}
    for r in counts:
        votes[tuple(r[:3])] = votes.get(tuple(r[:3]), 0) + r["count"]
    _, odds = reliabilities(votes)
    accepted = [s for s, p in fit_shapes([(r["shape"], odds[tuple(r[:3])], r["count"]) for r in counts]).items() if p > 0.5]
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])

    def ordered(spans: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda x: F.struct(
            x["start"].alias("start"), rank[x["kind"]].alias("rank"), x["kind"].alias("kind"), x["end"].alias("end"))))

    return found.select("doc_id", ordered(F.col("base")).alias("base"),
                        ordered(F.filter("further", lambda x: x["shape"].isin(accepted))).alias("further"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts by kind, and the spans as text."""
    def text(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(read(spark, root, "documents"))
    return found.select(
        "doc_id", *map(number, BASE),
        F.sha2(text(F.col("base")), 256).alias("base_sha256"),
        text(F.array_sort(F.concat("base", "further"))).alias("spans"))
