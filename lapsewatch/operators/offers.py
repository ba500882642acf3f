"""Item-based product recommendations, using co-occurrence with a customer's past purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    negate,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from lapsewatch.operators.ranking import with_exclusive_running_total
from lapsewatch.operators.skew import fan_out_join, get_parallelism
from lapsewatch.schemas import CUSTOMER_KEY
from lapsewatch.storage import materialize

OFFERS = 3

# Pair generation is distributed across tasks for invoices with more products than this.
LONG_BASKET = 500
# Extra neighbours to check, beyond the number of offers, before falling back to a product's full list.
SPARE_NEIGHBOURS = 20


def _count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Count the invoices containing each pair of product IDs (``product`` < ``partner``) as ``both``.

    Each product is shuffled with an array of its partners, so pairs are only exploded in the task that counts them.
    """
    per_invoice = baskets.groupBy("invoice").agg(
        sort_array(collect_list("product")).alias("products")
    )
    basket_arrays = materialize(per_invoice, "baskets")
    basket_size = size("products")
    small_baskets = basket_arrays.filter(basket_size <= LONG_BASKET).select(
        "products", posexplode("products").alias("place", "product")
    )
    partner_lists = small_baskets.select(
        "product", F.slice("products", col("place") + 2, basket_size).alias("partners")
    )
    large_baskets = basket_arrays.filter(basket_size > LONG_BASKET).select(
        "invoice", explode("products").alias("product")
    )
    large_pairs = fan_out_join(
        large_baskets,
        large_baskets.withColumnRenamed("product", "partner"),
        ["invoice"],
    ).filter("product < partner")
    repartitioned = partner_lists.union(
        large_pairs.select("product", array("partner"))
    ).repartition(get_parallelism(baskets), "product")
    pairs = repartitioned.select("product", explode("partners").alias("partner"))
    return pairs.groupBy("product", "partner").agg(count("*").alias("both"))


def product_neighbours(baskets: DataFrame) -> DataFrame:
    """Return the co-purchased ``codes`` and their ``scores`` for each ``stock_code``, most similar first.

    ``baskets`` is a materialized table of distinct invoice and stock code pairs. The score is the Jaccard
    similarity: invoices with both products divided by invoices with either. List length is bounded by the
    catalogue size, and pair generation for very large invoices is distributed across tasks.
    """
    code = col("stock_code")
    other_code = col("other")
    # Assign low IDs to rare products to avoid skew: a best seller's pairs are spread over its partners' tasks.
    indexed = with_exclusive_running_total(
        baskets.groupBy(code).count(), ["count", "stock_code"], lit(1)
    )
    products = materialize(
        indexed.select(col("total_before").cast("int").alias("product"), code, "count"),
        "products",
    )
    cooccurrences = _count_cooccurrences(baskets.join(products, "stock_code"))
    pair_counts = cooccurrences.join(
        products.toDF("product", "stock_code", "own"), "product"
    )
    pair_counts = pair_counts.join(
        products.toDF("partner", "other", "others"), "partner"
    )
    neg_jaccard = -col("both") / (col("own") + col("others") - col("both"))
    symmetric_pairs = array(
        struct(code, other_code),
        struct(other_code.alias("stock_code"), code.alias("other")),
    )
    ranked = sort_array(collect_list(struct("loss", "other"))).alias("ranked")
    neighbours = (
        pair_counts.select(neg_jaccard.alias("loss"), inline(symmetric_pairs))
        .groupBy(code)
        .agg(ranked)
    )
    scores = transform("ranked.loss", negate).alias("scores")
    return neighbours.select(code, col("ranked.other").alias("codes"), scores)


def recommend_top_offers(
    customers: DataFrame, neighbours: DataFrame, num_offers: int = OFFERS
) -> DataFrame:
    """Recommend the top products not in each customer's ``bought`` list, with the source product in ``because_of``.

    Only the first ``num_offers`` unpurchased neighbours of a product can qualify, so the lists are truncated
    to those before being flattened. A short prefix of each list nearly always contains them; the full list is
    joined only for customers who have bought too much of that prefix. Ties are broken by ascending stock code.
    """
    candidate_codes = F.slice("codes", 1, size("bought") + num_offers)
    new_codes = F.slice(array_except(candidate_codes, "bought"), 1, num_offers)

    def build_candidate(code: Column) -> Column:
        score = get("scores", (array_position("codes", code) - 1).cast("int"))
        return struct(
            (-score).alias("loss"),
            code.alias("code"),
            col("stock_code").alias("because_of"),
        )

    prefix_size = num_offers + SPARE_NEIGHBOURS
    prefix_cols = [
        F.slice(name, 1, prefix_size).alias(name) for name in ("codes", "scores")
    ]
    prefixes = materialize(
        neighbours.select(
            "stock_code", *prefix_cols, (size("codes") > prefix_size).alias("has_more")
        ),
        "heads",
    )
    purchased = customers.select(
        *CUSTOMER_KEY, "bought", explode("bought").alias("stock_code")
    )
    with_prefix = purchased.join(prefixes, "stock_code")
    needs_full_list = col("has_more") & (size(new_codes) < num_offers)
    with_full_list = (
        with_prefix.filter(needs_full_list)
        .select(*purchased.columns)
        .join(neighbours, "stock_code")
    )
    candidate_cols = [
        *CUSTOMER_KEY,
        transform(new_codes, build_candidate).alias("proposals"),
    ]
    candidates = (
        with_prefix.filter(~needs_full_list)
        .select(*candidate_cols)
        .union(with_full_list.select(*candidate_cols))
    )
    ranked = candidates.groupBy(*CUSTOMER_KEY).agg(
        sort_array(flatten(collect_list("proposals"))).alias("ranked")
    )
    top_codes = F.slice(array_distinct("ranked.code"), 1, num_offers)
    top_offers = transform(
        top_codes,
        lambda code: get(
            "ranked", (array_position("ranked.code", code) - 1).cast("int")
        ),
    )
    return ranked.select(
        *CUSTOMER_KEY, posexplode(top_offers).alias("place", "offer")
    ).select(
        *CUSTOMER_KEY,
        (col("place") + 1).alias("offer_rank"),
        col("offer.code").alias("stock_code"),
        (-col("offer.loss")).alias("score"),
        "offer.because_of",
    )
