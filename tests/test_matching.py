"""Pairing of till card tenders with settlement lines, checked against counts worked out by brute force."""

from collections import Counter

from tillrecon import jobs
from tillrecon.operators import number_within
from tillrecon.sources.tables import Tables


def test_number_within_is_one_to_n_per_group_even_for_a_hot_group(spark):
    # Made-up rows: one group holds most rows, a few small groups, NULL group keys and tied order values.
    rows = [("hot", None, i % 17, f"id{i}") for i in range(3000)]
    rows += [("small", 1, 5, "a"), ("small", 1, 5, "b"), ("small", 1, 3, "c"), ("lone", 2, 0, "x")]
    rows += [(None, None, 1, "n1"), (None, None, 1, "n2"), ("tied", 3, 9, "t"), ("tied", 3, 9, "t")]
    df = spark.createDataFrame(rows, "g string, h int, o int, id string")
    for buckets in (1, 7, 64):
        got = number_within(df, ["g", "h"], ["o", "id"], buckets=buckets).collect()
        assert len(got) == len(rows)
        seqs: dict = {}
        for r in got:
            seqs.setdefault((r.g, r.h), []).append(r._seq)
        sizes = Counter((r[0], r[1]) for r in rows)
        assert {k: sorted(v) for k, v in seqs.items()} == {k: list(range(1, n + 1)) for k, n in sizes.items()}


def test_one_bucket_numbers_in_order(spark):
    df = spark.createDataFrame([("g", 3, "c"), ("g", 1, "a"), ("g", 2, "b")], "g string, o int, id string")
    got = number_within(df, ["g"], ["o", "id"], buckets=1).orderBy("_seq").collect()
    assert [r.id for r in got] == ["a", "b", "c"]


def test_line_matching_pairs_min_of_both_sides_per_group(spark, small):
    out = jobs.pos_card_line_matching(spark, small).toPandas()
    key = ["store", "business_date", "amount"]
    has_t = out["tender_id"].notna()
    has_s = out["settlement_feed"].notna()
    assert (has_t | has_s).all()
    assert ((out["status"] == "matched") == (has_t & has_s)).all()
    per = out.assign(t=has_t, s=has_s, m=has_t & has_s).dropna(subset=key).groupby(key)[["t", "s", "m"]].sum()
    assert (per["m"] == per[["t", "s"]].min(axis=1)).all()
    # Each tender appears once.
    assert out.loc[has_t, "tender_id"].is_unique

    # Every card tender and every settlement line is in the output once, worked out from the raw tables.
    t = Tables(spark, small)
    tenders = t.pos_tenders.where("mop_desc = 'Credit Card'").toPandas()
    assert sorted(out.loc[has_t, "tender_id"].astype("int64")) == sorted(tenders["tender_id"])
    assert has_s.sum() == t.card_a_settlements.count() + t.card_b_settlements.count()
    assert (out["reason"].isna() == (out["status"] == "matched")).all()
