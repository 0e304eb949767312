"""Co-purchase analysis: product lists, pair counts, co-occurrence, rules and recommendations.

The pair counter counts, for each buyer, every unordered pair of positions in
the buyer's purchase list. With ``n_a`` lines of product a and ``n_b`` of b that
is ``n_a * n_b`` for a < b and ``n_a * (n_a - 1) / 2`` for the self-pair. The
operators use this closed form: lines are first reduced to one row per
(user, product) with its count, and pairs come from a self-join of that
reduced table on ``user_id``. Nothing enumerates list positions. A buyer of very
many products has far more pairs than products, so the join cuts such a buyer's
products into shares that different tasks pair with all the others. The number of
tasks follows the number of pairs, which is known before the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import COMPLETE_LINES_SQL
from shoplens.plans.workspace import saved

USER_PRODUCT_LISTS_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL})
SELECT user_id, list_sort(list(product_id)) AS products FROM lines GROUP BY user_id
"""

_USER_PRODUCT_COUNTS_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL})
SELECT user_id, product_id, count(*) AS n FROM lines GROUP BY 1, 2
"""

USER_PRODUCT_PAIRS_SQL = f"""
WITH c AS ({_USER_PRODUCT_COUNTS_SQL})
SELECT a.user_id, a.product_id AS product_a, b.product_id AS product_b,
       CASE WHEN a.product_id = b.product_id THEN a.n * (a.n - 1) // 2 ELSE a.n * b.n END AS pair_count
FROM c a JOIN c b ON a.user_id = b.user_id AND a.product_id <= b.product_id
WHERE a.product_id < b.product_id OR a.n > 1
"""

COOCCURRENCE_MATRIX_SQL = f"""
WITH p AS ({USER_PRODUCT_PAIRS_SQL})
SELECT product_a, product_b, sum(pair_count)::BIGINT AS pair_count, count(*) AS users
FROM p GROUP BY 1, 2
"""

PRODUCT_ASSOCIATIONS_SQL = f"""
WITH c AS ({_USER_PRODUCT_COUNTS_SQL}),
n AS (SELECT count(DISTINCT user_id) AS n FROM c),
u AS (SELECT product_id, count(*) AS u FROM c GROUP BY 1),
pairs AS (SELECT a.product_id AS x, b.product_id AS y, count(*) AS u_ab
          FROM c a JOIN c b ON a.user_id = b.user_id AND a.product_id <> b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT x AS antecedent, y AS consequent, u_ab AS users,
       CAST(u_ab AS DOUBLE) / n.n AS support,
       CAST(u_ab AS DOUBLE) / ua.u AS confidence,
       CAST(u_ab AS DOUBLE) * n.n / (CAST(ua.u AS DOUBLE) * ub.u) AS lift
FROM pairs JOIN u ua ON ua.product_id = x JOIN u ub ON ub.product_id = y CROSS JOIN n
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH m AS ({COOCCURRENCE_MATRIX_SQL}),
both_ways AS (
  SELECT product_a AS product_id, product_b AS recommended_id, pair_count FROM m WHERE product_a <> product_b
  UNION ALL
  SELECT product_b, product_a, pair_count FROM m WHERE product_a <> product_b),
ranked AS (
  SELECT product_id, recommended_id, pair_count,
         CAST(row_number() OVER (PARTITION BY product_id ORDER BY pair_count DESC, recommended_id) AS INTEGER)
           AS rank
  FROM both_ways)
SELECT * FROM ranked WHERE rank <= 5
"""

USER_RECOMMENDATIONS_SQL = f"""
WITH c AS ({_USER_PRODUCT_COUNTS_SQL}),
r AS ({PRODUCT_RECOMMENDATIONS_SQL}),
cand AS (
  SELECT c.user_id, r.recommended_id AS product_id, sum(r.pair_count)::BIGINT AS score
  FROM c JOIN r ON r.product_id = c.product_id
  WHERE NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.user_id = c.user_id AND c2.product_id = r.recommended_id)
  GROUP BY 1, 2),
ranked AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER)
           AS rank, product_id, score
  FROM cand WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 5
"""


PRODUCTS_PER_SHARE = 2_000
PAIRS_PER_TASK = 4_000_000
ROWS_AT_ONCE = 200_000
PARTNERS = 5


def user_product_lists(lines: DataFrame) -> DataFrame:
    """Every product each user bought, repeats kept, as one ascending list per user."""
    return lines.where(F.col("product_id").isNotNull()).groupBy("user_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("products")
    )


def user_product_counts(lines: DataFrame) -> DataFrame:
    """``(user_id, product_id, n)``: lines per user and product; NULL products skipped."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _pair_tasks(counts: DataFrame, pairs_per_task: int) -> int:
    """How many tasks make the pairs of ``counts`` with about ``pairs_per_task`` each; all cores get one at least.

    Each of a buyer's ``own`` products stands for its share of the buyer's own * (own + 1) / 2 pairs.
    """
    pairs = counts.agg(F.sum((F.col("own").cast("double") + 1) / 2)).first()[0] or 0
    return max(counts.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / pairs_per_task))


def _same_buyer_pairs(counts: DataFrame, share: int = PRODUCTS_PER_SHARE,
                      pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """``(user_id, product_a, n_a, product_b, n_b)`` for products a <= b of one buyer.

    counts: ``(user_id, product_id, n)``; more columns follow likewise for a and b. One task pairs at most about ``share``
    products with a buyer's others; a buyer of more is spread over several. A task
    makes about ``pairs_per_task`` pairs, so that summing them up takes little memory.
    """
    own = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    sized = saved(counts.where(F.col("user_id").isNotNull()).withColumn("own", own), "pairs")
    tasks = _pair_tasks(sized, pairs_per_task)
    sized = sized.withColumn("shares", F.ceil(F.col("own") / share).cast("int"))
    a, b = ([F.col(c).alias(f"{c.removesuffix('_id')}_{side}") for c in counts.columns if c != "user_id"] for side in "ab")
    a = sized.select(
        "user_id", *a,
        F.pmod(F.hash("product_id"), "shares").alias("share"))
    b = sized.select(
        "user_id", *b,
        F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    a, b = (side.repartition(tasks, "user_id", "share") for side in (a, b))
    # Files look small enough to broadcast long before their rows are.
    return a.join(b.hint("merge"), ["user_id", "share"]).where("product_a <= product_b").drop("share")


def user_product_pairs(lines: DataFrame, share: int = PRODUCTS_PER_SHARE, best: int = 0) -> DataFrame:
    """Pair counts per user with ``product_a <= product_b``, as the list-position counter gives.

    ``lines`` are complete purchase lines, so every line has a user.

    best: if given, a column ``leads`` tells which products are among the ``best`` + 1
    that the user bought most: 1 for product_a, 2 for product_b, 3 for both. Where no
    other user bought the pair, only such a product can be one of the other's ``best``
    partners, as those before it in the user's order all count for as much or more.
    """
    pair_count = F.when(
        F.col("product_a") == F.col("product_b"), F.expr("n_a * (n_a - 1) div 2")
    ).otherwise(F.col("n_a") * F.col("n_b")).cast("bigint")
    counts = user_product_counts(lines)
    if best:
        place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("n"), "product_id"))
        counts = counts.withColumn("lead", (place <= best + 1).cast("int"))
    leads = [(F.col("lead_a") + 2 * F.col("lead_b")).alias("leads")] if best else []
    return (
        _same_buyer_pairs(counts, share)
        .where((F.col("product_a") < F.col("product_b")) | (F.col("n_a") > 1))
        .select("user_id", "product_a", "product_b", pair_count.alias("pair_count"), *leads)
    )


def cooccurrence_matrix(pairs: DataFrame) -> DataFrame:
    """Pair counts summed over users, with the number of users per pair.

    ``leads`` of :func:`user_product_pairs` is kept; it is 3 for pairs of several users.
    """
    leads = [F.when(F.count(F.lit(1)) > 1, 3).otherwise(F.max("leads")).alias("leads")] if "leads" in pairs.columns else []
    return pairs.groupBy("product_a", "product_b").agg(
        F.sum("pair_count").cast("bigint").alias("pair_count"),
        F.count(F.lit(1)).alias("users"),
        *leads,
    )


def _both_ways(pairs: DataFrame, one: str, other: str, value: str) -> DataFrame:
    """Each pair of product_a and product_b in both orders, from a single pass over the pairs.

    If there are ``leads``, only the orders that end in a product which leads.
    """
    leads = F.col("leads") if "leads" in pairs.columns else F.lit(3)
    return pairs.where(leads > 0).select(value, F.inline(F.array(*[
        F.struct(F.col(a).alias(one), F.col(b).alias(other), (leads.bitwiseAND(bit) > 0).alias("led"))
        for a, b, bit in (("product_a", "product_b", 2), ("product_b", "product_a", 1))
    ]))).where("led").select(one, other, value)


def product_associations(lines: DataFrame, min_users: int = 2) -> DataFrame:
    """Rules a -> b between different products bought by the same users.

    ``users`` = users who bought both, ``support`` = users / all users,
    ``confidence`` = users / buyers of a, ``lift`` = users * N / (buyers of a * buyers of b).
    Products bought by fewer than ``min_users`` users cannot reach the
    threshold, so they are removed before the pair join; N is counted first.
    """
    owners = user_product_counts(lines)
    n_users = owners.select(F.count_distinct("user_id").alias("n_users"))
    buyers = owners.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    popular = owners.join(buyers.where(F.col("buyers") >= min_users), "product_id", "left_semi")
    shared = (
        _same_buyer_pairs(popular).where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("users"))
        .where(F.col("users") >= min_users)
    )
    both_ways = _both_ways(shared, "antecedent", "consequent", "users")
    ua = buyers.select(F.col("product_id").alias("antecedent"), F.col("buyers").alias("u_a"))
    ub = buyers.select(F.col("product_id").alias("consequent"), F.col("buyers").alias("u_b"))
    users = F.col("users").cast("double")
    return (
        both_ways.join(ua, "antecedent").join(ub, "consequent")
        # n_users is a single row: the scalar every rule is divided by.
        .crossJoin(F.broadcast(n_users))
        .select(
            "antecedent", "consequent", "users",
            (users / F.col("n_users")).alias("support"),
            (users / F.col("u_a")).alias("confidence"),
            (users * F.col("n_users") / (F.col("u_a").cast("double") * F.col("u_b"))).alias("lift"),
        )
    )


def _best_partners(batches: Iterator[pa.RecordBatch], k: int, rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The k best rows of each product among ``batches`` of product, partner and count.

    New rows are first held against the product's k-th best so far, which few of
    them beat, and only those are sorted.
    """
    best = np.zeros((3, 0), np.int64)
    held, size = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(np.stack([column.to_numpy() for column in batch.columns]))
            size += len(batch)
            if size < max(rows, 2 * best.shape[1]):
                continue
        new = np.concatenate([*held, best[:, :0]], 1)
        held, size = [], 0
        last = np.flatnonzero(best[0, k - 1:] == best[0, :max(best.shape[1] - k + 1, 0)]) + k - 1
        if len(last):
            product, partner, count = best[:, last]
            at = np.minimum(np.searchsorted(product, new[0]), len(last) - 1)
            new = new[:, (product[at] != new[0]) | (new[2] > count[at]) | ((new[2] == count[at]) & (new[1] < partner[at]))]
        both = np.concatenate([best, new], 1)
        both = both[:, np.lexsort((both[1], -both[2], both[0]))]
        keep = np.ones(both.shape[1], bool)
        keep[k:] = both[0, k:] != both[0, :-k]
        best = both[:, keep]
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], ["product_id", "recommended_id", "pair_count"])


def product_recommendations(matrix: DataFrame, k: int = PARTNERS) -> DataFrame:
    """For each product, the k partners with the highest pair count (ties to the lower id).

    The co-occurrence matrix is read in both directions without self-pairs. Most
    products have far more than k partners, so all but the best are dropped where
    a product's partners meet, and only those left are ranked. Where the matrix has
    ``leads`` for at least k products, partners that cannot be among the best are not
    even sent there.
    """
    both_ways = _both_ways(matrix.where(F.col("product_a") != F.col("product_b")), "product_id", "recommended_id", "pair_count")
    best = both_ways.repartition("product_id").mapInArrow(lambda batches: _best_partners(batches, k), both_ways.schema)
    ranking = Window.partitionBy("product_id").orderBy(F.desc("pair_count"), "recommended_id")
    return (
        best.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("product_id", "recommended_id", "pair_count", "rank")
    )


def user_recommendations(lines: DataFrame, recommendations: DataFrame, k: int = 5) -> DataFrame:
    """Top k products for each user from the recommendations of what they bought.

    A candidate's score sums the pair counts of every distinct product the user
    bought that recommends it; products the user already bought are excluded.
    Each owned product contributes at most the bounded recommendation list, so
    the candidate table grows linearly with the (user, product) table.
    """
    owned = lines.where(F.col("product_id").isNotNull()).select("user_id", "product_id").distinct()
    candidates = (
        owned.join(recommendations.select("product_id", "recommended_id", "pair_count"), "product_id")
        .select("user_id", F.col("recommended_id").alias("product_id"), "pair_count")
        .join(owned, ["user_id", "product_id"], "left_anti")
        .groupBy("user_id", "product_id")
        .agg(F.sum("pair_count").cast("bigint").alias("score"))
        .where(F.col("score") > 0)
    )
    ranking = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        candidates.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "product_id", "score")
    )


def _sales_ranking(lines: DataFrame) -> DataFrame:
    """``(product_id, place)``: products numbered 1, 2 ... by falling sales, ties to the lower id.

    Every task numbers its range of the sorted products, and the sizes of the ranges before are added.
    """
    sold = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "product_id")
    # Such an id holds the number of the range in its upper 31 bits and that of the row, from 0, in the others.
    ranked = saved(sold.select("product_id", F.monotonically_increasing_id().alias("id")), "ranking").select(
        "product_id", F.shiftright("id", 33).alias("range"), (F.col("id") % (1 << 33)).alias("row"))
    sizes = ranked.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("before"))
    return ranked.join(F.broadcast(before), "range").select("product_id", (F.col("before") + F.col("row") + 1).alias("place"))


def popular_suggestions(lines: DataFrame, k: int = 5, buyers: DataFrame | None = None) -> DataFrame:
    """``(user_id, rank, product_id)``: the k best-selling products that each buyer has not bought.

    With a buyer's own products numbered 1, 2 ... by their place in the sales
    ranking, place minus number tells how many others stand before each, and so
    which places are left. They end k places after the number of products of the
    buyer with most, so nobody is compared with the rest of the ranking.

    buyers: ``user_id`` of those who get suggestions; all buyers if not given.
    """
    own = lines.select("user_id", "product_id").distinct()
    if buyers is not None:
        own = own.join(buyers, "user_id", "left_semi")
    own = saved(own, "own_products")
    most = own.groupBy("user_id").count().select(F.max("count") + k).scalar()
    places = _sales_ranking(lines).where(F.col("place") <= most)
    number = F.row_number().over(Window.partitionBy("user_id").orderBy(F.asc_nulls_last("place")))
    before = own.join(places, "product_id", "left").withColumn("others", F.col("place") - number).groupBy("user_id").agg(
        *[F.count_if(F.col("others") < rank).alias(f"own_{rank}") for rank in range(1, k + 1)])
    free = before.select("user_id", F.inline(F.array(*[
        F.struct(F.lit(rank).alias("rank"), (F.col(f"own_{rank}") + rank).alias("place"))
        for rank in range(1, k + 1)])))
    return free.join(places, "place").select("user_id", "rank", "product_id")


def recommendation_backtest(lines: DataFrame, start: str = "2024-12-01", end: str = "2025-01-01",
                            k: int = 5) -> DataFrame:
    """How often suggestions made before ``start`` name a product the buyer first buys before ``end``.

    ``copurchase`` suggests by :func:`user_recommendations`, ``popular`` by
    :func:`popular_suggestions`, both from earlier lines alone. A hit is a user
    with a new product among the first 1, 2 ... k suggestions. Everybody's earlier
    lines count for what goes together and sells best, but only users with a new
    product get suggestions.
    """
    times = F.col("timestamp")
    train = lines.where(times < F.lit(start).cast("timestamp_ntz"))
    test = lines.where((times >= F.lit(start).cast("timestamp_ntz")) & (times < F.lit(end).cast("timestamp_ntz")))
    bought = test.select("user_id", "product_id").distinct()
    # Earlier lines of users without later ones are dropped before they are shuffled.
    earlier = train.select("user_id", "product_id").join(bought.select("user_id").distinct(), "user_id", "left_semi").distinct()
    new = saved(
        bought.join(earlier.select("user_id").distinct(), "user_id", "left_semi")
        .join(earlier, ["user_id", "product_id"], "left_anti"), "new_products")
    buyers = new.select("user_id").distinct()
    partners = product_recommendations(cooccurrence_matrix(user_product_pairs(train, best=PARTNERS)), PARTNERS)
    suggested = (
        user_recommendations(train.join(buyers, "user_id", "left_semi"), partners, k)
        .select(F.lit("copurchase").alias("method"), "user_id", "rank", "product_id")
        .unionByName(popular_suggestions(train, k, buyers).withColumn("method", F.lit("popular")))
    )
    first_hits = suggested.join(new, ["user_id", "product_id"]).groupBy("method", "user_id").agg(
        F.min("rank").alias("rank"))
    hits = first_hits.groupBy("method", "rank").agg(F.count(F.lit(1)).alias("n"))
    rows = lines.sparkSession.createDataFrame(
        [(method, rank) for method in ("copurchase", "popular") for rank in range(1, k + 1)], "method string, rank int")
    users = new.select(F.count_distinct("user_id")).scalar()
    upto = Window.partitionBy("method").orderBy("rank")
    return (
        rows.join(hits, ["method", "rank"], "left")
        .select("method", F.col("rank").alias("k"), users.alias("users"),
                F.coalesce(F.sum("n").over(upto), F.lit(0)).cast("bigint").alias("hits"))
        .withColumn("hit_rate", F.try_divide("hits", "users"))
    )


RECOMMENDATION_BACKTEST_SQL = f"""
WITH all_lines AS ({COMPLETE_LINES_SQL}),
train AS (SELECT * FROM all_lines WHERE "timestamp" < TIMESTAMP '2024-12-01'),
owned AS (SELECT DISTINCT user_id, product_id FROM train),
fresh AS (SELECT DISTINCT user_id, product_id FROM all_lines
          WHERE "timestamp" >= TIMESTAMP '2024-12-01' AND "timestamp" < TIMESTAMP '2025-01-01'
            AND user_id IN (SELECT user_id FROM train)
            AND (user_id, product_id) NOT IN (SELECT (user_id, product_id) FROM owned)),
sold AS (SELECT product_id, count(*) AS n FROM train GROUP BY 1),
popular AS (
  SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, product_id) AS rank
  FROM (SELECT DISTINCT user_id FROM fresh) CROSS JOIN sold
  WHERE (user_id, product_id) NOT IN (SELECT (user_id, product_id) FROM owned)),
suggested AS (
  SELECT 'popular' AS method, * FROM popular WHERE rank <= 5 UNION ALL
  SELECT 'copurchase', user_id, product_id, rank
  FROM ({USER_RECOMMENDATIONS_SQL.replace("FROM order_lines", """FROM (SELECT * FROM order_lines WHERE "timestamp" < TIMESTAMP '2024-12-01')""")})),
hits AS (SELECT method, user_id, min(rank) AS rank FROM suggested JOIN fresh USING (user_id, product_id) GROUP BY 1, 2),
u AS (SELECT count(DISTINCT user_id) AS users FROM fresh)
SELECT m.method, CAST(k AS INTEGER) AS k, users, count(h.user_id) AS hits, count(h.user_id) / nullif(users, 0) AS hit_rate
FROM (VALUES ('copurchase'), ('popular')) m(method) CROSS JOIN range(1, 6) r(k) CROSS JOIN u
LEFT JOIN hits h ON h.method = m.method AND h.rank <= k
GROUP BY 1, 2, 3
"""
