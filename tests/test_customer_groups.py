"""Every customer is in one group that its ranges describe and that can't be cut further."""

from shoplens.operators import cleaning, sales
from shoplens.operators.customer_groups import TRAITS, customer_groups
from shoplens.sources import tables


def test_groups_follow_their_laws(spark, sf001, odd):
    for folder, k in ((sf001, 10), (odd, 25)):
        users, lines = tables.shop_users(spark, folder), cleaning.complete_lines(tables.order_lines(spark, folder))
        summary = sales.user_purchase_summary(lines)
        low = lambda value: (value is not None, value if value is not None else 0)
        people = [((low(r.city), low(r.birth_year), low(r.signup_ts.year)), r.total_orders, r.total_spent)
                  for r in users.join(summary, "user_id").collect()]
        groups, seen = customer_groups(users, summary, k).collect(), 0
        for g in groups:
            box = [(low(g[f"{t}_from"]), low(g[f"{t}_to"])) for t in TRAITS]
            inside = [p for p in people if all(a <= v <= b for v, (a, b) in zip(p[0], box))]
            seen += len(inside)
            assert len(inside) == g.customers >= k
            assert abs(sum(p[1] for p in inside) / len(inside) - g.avg_orders) < 1e-9
            assert abs(sum(p[2] for p in inside) / len(inside) - g.avg_spent) < 1e-6 * max(1, g.avg_spent)
            for at in range(3):
                values = sorted(p[0][at] for p in inside)
                assert values[k - 1] == values[-1] or all(
                    not k <= sum(v <= cut for v in values) <= len(values) - k for cut in set(values))
        assert seen == len(people)


def test_too_few_customers(spark, sf001):
    users = tables.shop_users(spark, sf001).limit(9)
    summary = users.selectExpr("user_id", "1L AS total_orders", "2.0D AS total_spent", "2.0D AS avg_order_value")
    assert customer_groups(users, summary).collect() == [] == customer_groups(users.limit(0), summary).collect()
