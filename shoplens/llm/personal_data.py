"""Personal data in texts, found by patterns and by labelers that vote.

Strict patterns find addresses and numbers of four kinds. Looser patterns propose
more candidates, such as phone numbers in national form. Each labeler votes on a
candidate from its own point of view: its shape, a gazetteer of known codes, the
words before it. Expectation-maximisation estimates from all votes of the corpus
how reliable each labeler is, and the estimated labels train a classifier over
the candidates' features, which decides on the spans to add.
"""

from __future__ import annotations

import json
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import documents
from shoplens.plans.workspace import saved

# Kinds that are always reported, with their patterns. Possessive repeats and the
# look at the character before a match keep long runs of one kind of character linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Candidates for the labelers: national phone numbers, addresses spelt out, and numbers of persons.
CANDIDATES = {
    "national_phone": r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "spelt_email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,64}\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]{2,63}(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z]{2,12})++",
    "person_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

CONTEXT_CHARS = 32
# Words in English, German, French and Spanish that come before personal data, and before other numbers.
PERSONAL_WORDS = (
    r"(?iU)\b(?:phone|tel|telephone|call|mobile|cell|fax|contact|reach|text|mail|e-mail|email|write|ssn|social security|insurance|"
    r"telefon|anrufen|handy|mobil|kontakt|schreiben|versicherung|téléphone|appeler|portable|courriel|écrire|joindre|sécurité sociale|"
    r"teléfono|llamar|llame|móvil|correo|escribir|contacto|seguro social)\b"
)
OTHER_WORDS = (
    r"(?iU)\b(?:order|invoice|part|item|sku|isbn|version|page|section|serial|model|ticket|case|figure|table|tracking|account|"
    r"bestellung|rechnung|artikel|seite|modell|konto|commande|facture|article|modèle|compte|pedido|factura|artículo|página|modelo|cuenta)\b"
)
# Area codes that belong to services, not persons, and endings of mail hosts.
SERVICE_CODES = "800 822 833 844 855 866 877 888 900".split()
# Endings of mail hosts: any country's two letters, or one of these.
HOST_ENDING = "[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|pro|mobi|online|site|shop|store|cloud|email|dev|app|tech"
LABELERS = ("shape", "gazetteer", "context")
EM_STEPS = 50
# How often each labeler is expected to cast each vote on personal and on other data, before the corpus tells.
# Many numbers have a fitting shape, so a yes from there says little.
EXPECTED_VOTES = {
    "shape": {True: {1: 0.9, 0: 0.05, -1: 0.05}, False: {1: 0.5, 0: 0.05, -1: 0.45}},
    "gazetteer": {True: {1: 0.6, 0: 0.3, -1: 0.1}, False: {1: 0.1, 0: 0.3, -1: 0.6}},
    "context": {True: {1: 0.6, 0: 0.3, -1: 0.1}, False: {1: 0.1, 0: 0.3, -1: 0.6}},
}
EXPECTED_WEIGHT = 10
BASE_RATE = "base rate"

MARK, STAND_IN = "\x01", "\x02"
PIECES_AT_ONCE = 512


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern, leftmost first, as (kind, start, end, found) in characters.

    Marks set around the matches cut the text into pieces, every other of which is a match.
    """
    pieces = F.split(F.regexp_replace(F.translate(text, MARK, STAND_IN), f"({pattern})", f"{MARK}$1{MARK}"), MARK)
    none = F.array().cast("array<struct<kind: string, start: int, end: int, found: string>>")

    def placed(some: Column) -> Column:
        """Length of some pieces, of which the second, fourth ... are matches, and the matches' places among them."""
        return F.aggregate(some, F.struct(F.lit(0).alias("at"), F.lit(False).alias("hit"), none.alias("spans")), lambda done, piece: F.struct(
            (done["at"] + F.length(piece)).alias("at"), (~done["hit"]).alias("hit"),
            F.when(done["hit"], F.array_append(done["spans"], F.struct(
                F.lit(kind).alias("kind"), done["at"].alias("start"), (done["at"] + F.length(piece)).alias("end"), piece.alias("found")
            ))).otherwise(done["spans"]).alias("spans")))

    # Adding to an array copies it, so long texts are put together from blocks.
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(pieces), F.lit(1)), F.lit(PIECES_AT_ONCE)), lambda first: placed(F.slice(pieces, first, PIECES_AT_ONCE)))
    return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda done, block: F.struct(
        (done["at"] + block["at"]).alias("at"),
        F.concat(done["spans"], F.transform(block["spans"], lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["found"].alias("found")))).alias("spans"),
    ), lambda done: done["spans"])


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    reverse = F.reverse(digits)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda done, k: done + (
        lambda digit: F.when(k % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    )(F.substring(reverse, k, F.lit(1)).cast("int")))
    return total % 10 == 0


def base_spans(text: Column) -> Column:
    """Personal data of the four strict kinds, in the order of PATTERNS and then of the text."""
    digits = lambda s: F.regexp_replace(s["found"], "[^0-9]", "")
    valid = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["found"].rlike(OCTETS),
        "card": lambda s: F.when(F.length(digits(s)).between(13, 19), luhn(digits(s))).otherwise(False),
        "phone": lambda s: F.length(digits(s)).between(9, 15),
    }
    needed = {"email": "@", "phone": "+"}
    return F.concat(*[
        F.when(F.contains(text, F.lit(needed.get(kind, ""))), F.filter(matches(text, pattern, kind), valid[kind])).otherwise(F.array())
        for kind, pattern in PATTERNS.items()
    ])


def _votes(c: Column) -> Column:
    """Each labeler's vote on a candidate: 1 for personal, -1 against, 0 for no opinion."""
    code = F.substring(F.regexp_replace(c["found"], "[^0-9]", ""), 1, 3)
    ending = F.lower(F.regexp_extract(c["found"], "([A-Za-z]+)$", 1))
    shape = F.when(c["kind"] == "national_phone", F.when(c["found"].rlike(r"^\(?[2-9][0-9]{2}\)?[\x20.-]+[2-9]"), 1).otherwise(-1)).when(
        c["kind"] == "person_number", F.when(c["found"].rlike(r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"), 1).otherwise(-1)).otherwise(1)
    gazetteer = F.when(c["kind"] == "national_phone", F.when(code.isin(SERVICE_CODES), -1).otherwise(0)).when(
        c["kind"] == "spelt_email", F.when(ending.rlike(f"^(?:{HOST_ENDING})$"), 1).otherwise(-1)).otherwise(0)
    context = F.when(c["before"].rlike(PERSONAL_WORDS), 1).when(c["before"].rlike(OTHER_WORDS), -1).otherwise(0)
    return F.struct(*[vote.cast("int").alias(name) for name, vote in zip(LABELERS, (shape, gazetteer, context))])


def _features(c: Column) -> Column:
    """What the classifier sees of a candidate: its kind, how it is written, and the labelers' votes on its kind."""
    marks = F.when(c["kind"] == "spelt_email", F.regexp_extract(c["found"], r"[\[(]", 0)).otherwise(F.regexp_replace(c["found"], "[0-9]+", "9"))
    return F.array(
        c["kind"], F.concat_ws(" ", c["kind"], marks),
        *[F.concat_ws(" ", c["kind"], F.lit(name), c["votes"][name]) for name in LABELERS],
    )


def estimated_labels(votes: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """How likely each pattern of votes means personal data.

    votes: number of candidates with each pattern; three labelers with three
    votes leave 27 patterns at most. A labeler's reliability is how often it casts
    each vote on personal data and how often on other data. One that says yes to
    everything says it to both alike, and so has no weight.
    """
    cast = {side: [dict(EXPECTED_VOTES[name][side]) for name in LABELERS] for side in (True, False)}
    share, likely, total = 0.5, {}, sum(votes.values())
    for _ in range(EM_STEPS):
        for pattern in votes:
            odds = log(share / (1 - share)) + sum(log(cast[True][k][v] / cast[False][k][v]) for k, v in enumerate(pattern))
            likely[pattern] = 1 / (1 + exp(-odds))
        # Each pattern counts for its likelier side: a rare side would dissolve in the other if both shared every pattern.
        weight = {True: {p: float(x > 0.5) for p, x in likely.items()}, False: {p: float(x <= 0.5) for p, x in likely.items()}}
        share = (1 + sum(n * weight[True][p] for p, n in votes.items())) / (2 + total)
        for side, own in weight.items():
            size = sum(n * own[p] for p, n in votes.items())
            for k, name in enumerate(LABELERS):
                for v, expected in EXPECTED_VOTES[name][side].items():
                    seen = sum(n * own[p] for p, n in votes.items() if p[k] == v)
                    cast[side][k][v] = (EXPECTED_WEIGHT * expected + seen) / (EXPECTED_WEIGHT + size)
    return likely


def feature_weights(counted: list[tuple[str, tuple[int, ...], int]], likely: dict[tuple[int, ...], float]) -> dict[str, float]:
    """What every feature adds to the log odds of personal data, from (feature, votes, candidates) counts and estimated labels.

    The base rate counts once, under ``BASE_RATE``; a feature adds how much more
    frequent it is among personal data than among the rest.
    """
    personal: dict[str, float] = {}
    every: dict[str, int] = {}
    for feature, votes, n in counted:
        personal[feature] = personal.get(feature, 0) + n * likely[votes]
        every[feature] = every.get(feature, 0) + n
    # Each candidate has one of the kinds as a feature.
    total, found = (sum(n for f, n in side.items() if f in CANDIDATES) for side in (every, personal))
    # A feature that is rare on one side leans on its share of all candidates.
    share = lambda n, of, f: (n + every[f] / total) / (of + 1)
    return {BASE_RATE: log((found + 1) / (total - found + 1))} | {
        f: log(share(personal[f], found, f) / share(n - personal[f], total - found, f)) for f, n in every.items()}


def train(candidates: DataFrame) -> dict[str, float]:
    """Weights of the span classifier from all candidates of a corpus.

    candidates: ``votes`` and ``features``. What reaches the driver is a count
    for each feature and pattern of votes, a few hundred at most.
    """
    counted = candidates.select("votes.*", F.explode("features").alias("feature")).groupBy("feature", *LABELERS).agg(
        F.count("*").alias("n")
    ).collect()
    rows = [(r.feature, tuple(r[name] for name in LABELERS), r["n"]) for r in counted]
    votes: dict[tuple[int, ...], int] = {}
    for feature, pattern, n in rows:
        if feature in CANDIDATES:
            votes[pattern] = votes.get(pattern, 0) + n
    return feature_weights(rows, estimated_labels(votes)) if votes else {}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Places of personal data in every document.

    docs: ``doc_id`` and ``text``; other columns are left out. Returns doc_id,
    ``base`` (the strict kinds ``email``, ``ip``, ``card`` and ``phone``) and
    ``added`` (candidates that the trained classifier accepts and that overlap no
    base span), both as arrays of kind, start and end in characters, end
    exclusive. An empty or NULL text has none; every row stays.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    proposed = F.when(F.col("whole").rlike(r"[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-|[\[(](?:at|AT)[\])]"), F.concat(
        *[matches(F.col("whole"), pattern, kind) for kind, pattern in CANDIDATES.items()]
    )).otherwise(F.array())
    before = lambda s: F.substring("whole", F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS)))
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    free = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    found = saved(
        docs.select(F.col("doc_id").cast("bigint"), text.alias("whole"))
        .withColumns({"base": F.transform(base_spans(F.col("whole")), place), "proposed": proposed})
        .withColumn("proposed", F.transform(F.filter("proposed", free), lambda s: s.withField("before", before(s))))
        .withColumn("proposed", F.transform("proposed", lambda s: s.withField("votes", _votes(s))))
        .select("doc_id", "base", F.transform("proposed", lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["votes"].alias("votes"), _features(s).alias("features")
        )).alias("proposed")), "personal-data")
    weights = F.from_json(F.lit(json.dumps(train(found.select(F.inline("proposed"))))), "map<string, double>")
    score = lambda s: F.aggregate(s["features"], F.coalesce(F.try_element_at(weights, F.lit(BASE_RATE)), F.lit(0.0)), lambda total, f: total + F.coalesce(F.try_element_at(weights, f), F.lit(0.0)))
    return found.select("doc_id", "base", F.transform(F.filter("proposed", lambda s: score(s) > 0), place).alias("added"))


def corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_personal_data(documents(spark, tables_dir)).select(
        "doc_id", *[number(kind) for kind in PATTERNS], F.sha2(told("base"), 256).alias("base_sha256"),
        told(F.concat("base", "added")).alias("spans"), F.size("added").cast("bigint").alias("n_added"),
    )
