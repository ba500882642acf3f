"""Check that offers stay exact and efficient for large baskets and long neighbour lists. All data is synthetic."""

import random

from lapsewatch.frames import create_local_dataframe
from lapsewatch.operators import offers
from tests.comparing import assert_same_rows
from tests.plans import count_output_rows


def baskets(spark, invoices):
    rows = [
        (str(invoice), code) for invoice, codes in enumerate(invoices) for code in codes
    ]
    return create_local_dataframe(spark, rows, "invoice string, stock_code string")


def test_small_baskets_avoid_pairwise_self_join(spark):
    neighbours_df = offers.product_neighbours(baskets(spark, ["ABCDEFGHIJ"] * 50))
    assert count_output_rows(neighbours_df, "Join") <= 2 * 45


def test_offers_are_exact_beyond_top_neighbours_and_for_large_baskets(
    spark, monkeypatch
):
    monkeypatch.setattr(offers, "SPARE_NEIGHBOURS", 1)
    monkeypatch.setattr(offers, "LONG_BASKET", 4)
    rng = random.Random(0)
    catalogue = "ABCDEFGHIJKLMN"
    invoices = [rng.sample(catalogue, rng.randint(1, 7)) for _ in range(25)]
    histories = [
        (customer_id, None, rng.sample(catalogue, customer_id % 15))
        for customer_id in range(45)
    ]
    invoices_by_code = {
        code: {i for i, codes in enumerate(invoices) if code in codes}
        for code in catalogue
    }

    def negative_jaccard(a, b):
        return -len(invoices_by_code[a] & invoices_by_code[b]) / len(
            invoices_by_code[a] | invoices_by_code[b]
        )

    expected = []
    for customer_id, country, purchased in histories:
        candidates = [code for code in catalogue if purchased and code not in purchased]
        nearest = {
            code: min((negative_jaccard(code, source), source) for source in purchased)
            for code in candidates
        }
        top_offers = sorted(
            (neg_score, code, source)
            for code, (neg_score, source) in nearest.items()
            if neg_score < 0
        )[:3]
        expected += [
            (customer_id, country, rank, code, -neg_score, source)
            for rank, (neg_score, code, source) in enumerate(top_offers, start=1)
        ]
    histories_df = create_local_dataframe(
        spark, histories, "customer_id bigint, country string, bought array<string>"
    )
    assert_same_rows(
        offers.recommend_top_offers(
            histories_df, offers.product_neighbours(baskets(spark, invoices))
        ),
        expected,
    )
