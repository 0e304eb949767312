"""The encryption key stays out of query plans."""

from shoplens.operators import privacy


def test_plan_hides_the_key(spark):
    key = bytes(range(32))
    users = spark.createDataFrame([(1, "a@example.org", "Ann", None)], "user_id long, email string, full_name string, phone string")
    encrypted = privacy.encrypt_user_contacts(users, key)
    plan = encrypted._jdf.queryExecution().toString()
    assert key.hex() not in plan.lower() and "00 01 02" not in plan
    row = privacy.decrypt_user_contacts(encrypted, key).first()
    assert (row.user_id, row.email, row.full_name, row.phone) == (1, "a@example.org", "Ann", None)
