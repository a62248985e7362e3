"""Customer maps on made-up accounts."""

from retailflow.plans.customers import customer_master_map


def test_same_companies_are_linked_over_long_chains(spark):
    chain = [(f"c{k:02d}", f"Name {k // 2}", f"site{(k + 1) // 2}.example") for k in range(30)]
    rows = [*chain, ("x1", "Alone", None), ("x2", None, ""), ("x3", " ", ""), ("y2", "one more", None), ("y1", " ONE MORE ", "other.example")]
    found = customer_master_map(spark.createDataFrame(rows, "customer_id string, customer_name string, website string"))
    got = {r.customer_id: (r.master_customer_id, r.account_count) for r in found.collect()}
    assert got == {
        **{x[0]: ("c00", 30) for x in chain}, "x1": ("x1", 1), "x2": ("x2", 1), "x3": ("x3", 1), "y1": ("y1", 2), "y2": ("y1", 2),
    }
