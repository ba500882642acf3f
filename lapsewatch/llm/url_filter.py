"""URL filtering using site rules first, with mined association rules as a fallback.

Uses only DataFrame expressions and MLlib's FP-growth, so row processing stays in the JVM.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    forall,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from lapsewatch.frames import require_columns
from lapsewatch.llm.joins import join_lookup, broadcast_if_small
from lapsewatch.operators.skew import repeat_rows, get_parallelism
from lapsewatch.storage import Materializer, materialize, scratch_tables

ALLOW, BLOCK = "allow", "block"

# Prevents floating-point error from dropping itemsets whose support is exactly at the threshold.
_ROUND_DOWN = 1 - 1e-9


class SiteRule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_words(url_part: Column) -> Column:
    return regexp_extract_all(lower(url_part), lit(r"\p{L}+"), lit(0))


def extract_url_tokens(url: Column) -> Column:
    """Extract the distinct words in a URL's host, path and query, prefixed by component, e.g. ``host:casino``."""
    query = regexp_extract(coalesce(url, lit("")), r"://[^?#]*\??([^#]*)", 1)

    def prefix_words(prefix: str, url_part: Column) -> Column:
        return transform(
            extract_words(url_part), lambda word: concat(lit(f"{prefix}:"), word)
        )

    token_arrays = (
        prefix_words("host", extract_host(url)),
        prefix_words("path", extract_path(url)),
        prefix_words("query", query),
    )
    return array_distinct(concat(*token_arrays))


def match_site_rule(url: Column, rules: Sequence[SiteRule]) -> Column:
    """Return the longest matching rule as a struct of ``rule`` and ``verdict``, or null. Block rules win ties."""
    host, path = extract_host(url), extract_path(url)
    match_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*match_exprs, lit(None).cast("struct<rule:string,verdict:string>"))


def mine_block_rules(
    labelled_df: DataFrame,
    min_support: float = 0.002,
    min_count: int = 3,
    min_confidence: float = 0.95,
    max_tokens: int | None = None,
    max_fp_growth_tokens: int = 10,
) -> DataFrame:
    """Mine URL token association rules that predict blocking from the ``url`` and ``blocked`` columns.

    A rule is kept if it matches at least a ``min_support`` fraction and ``min_count`` of the blocked rows,
    meets ``min_confidence``, and is not subsumed by a shorter rule. Frequent itemsets are mined with FP-growth.
    Since it would enumerate every subset of a long URL, baskets with more than ``max_fp_growth_tokens`` frequent
    tokens are mined level-wise instead. The split does not affect results: a globally frequent itemset is frequent
    in at least one partition (Savasere, Omiecinski and Navathe, 1995), and candidates are recounted on all rows.

    Rule length is unlimited unless ``max_tokens`` is set.

    Returns ``tokens``, ``anchor`` (the rarest token), ``support`` (blocked row count) and ``confidence``.
    Unlabelled rows are ignored and duplicates are counted. The result is empty if no rows are blocked.
    """
    valid_df = require_columns(labelled_df, ["url", "blocked"], "Rule mining").filter(
        col("blocked").isNotNull()
    )
    with scratch_tables(valid_df.sparkSession) as store:
        grouped = valid_df.groupBy(
            array_sort(extract_url_tokens(col("url"))).alias("basket")
        )
        baskets = store(
            grouped.agg(count_if("blocked").alias("support"), count("*").alias("rows"))
        )
        blocked_count = baskets.agg(F.sum("support")).first()[0] or 0
        min_support_count = max(min_count, min_support * blocked_count, 1)
        postings = baskets.withColumn("token", explode("basket"))
        frequent_tokens = broadcast_if_small(
            store(_aggregate_support(postings, ["token"], min_support_count)),
            octet_length("token"),
        )
        support_counts = _SupportCounts(
            baskets, frequent_tokens, min_support_count, store
        )
        min_support_ratio = min_support_count / max(blocked_count, min_support_count)

        frequent_postings = postings.filter(col("support") > 0).join(
            frequent_tokens, "token", "left_semi"
        )
        pruned_baskets = frequent_postings.groupBy("basket", "support").agg(
            sort_array(collect_list("token")).alias("items")
        )
        blocked_baskets = store(
            pruned_baskets.select(col("items").alias("basket"), "support")
        )
        is_long = size("basket") > max_fp_growth_tokens
        row_counts = dict(
            blocked_baskets.groupBy(is_long).agg(F.sum("support")).collect()
        )
        short_count = row_counts.get(False, 0)
        long_count = row_counts.get(True, 0)

        itemsets = (
            _fp_growth(blocked_baskets.filter(~is_long), min_support_ratio, store)
            if short_count
            else blocked_baskets.limit(0)
        )
        if max_tokens is not None:
            itemsets = itemsets.filter(size("basket") <= max_tokens)
        scored_dfs = [
            support_counts.score(itemsets.select(col("basket").alias("tokens")))
        ]
        if long_count:
            levels = _mine_itemsets_levelwise(
                blocked_baskets.filter(is_long),
                min_support_ratio * long_count,
                min_confidence,
                support_counts,
            )
            scored_dfs += islice(levels, max_tokens)
        confident_rules = store(
            reduce(DataFrame.union, scored_dfs)
            .filter(col("confidence") >= min_confidence)
            .distinct()
        )
        redundant_rules = _match_mined_rules(
            confident_rules.select(col("tokens").alias("basket")), confident_rules
        ).filter("basket != tokens")
        minimal_rules = confident_rules.join(
            redundant_rules.select(col("basket").alias("tokens")), "tokens", "left_anti"
        )
        return materialize(minimal_rules.drop("rows"), "url-rules")


def _aggregate_support(
    df: DataFrame, keys: Sequence[str], min_support_count: float
) -> DataFrame:
    totals = df.groupBy(*keys).agg(
        F.sum("support").alias("support"), F.sum("rows").alias("rows")
    )
    return totals.filter(col("support") >= min_support_count)


@dataclass(frozen=True)
class _SupportCounts:
    """Blocked (``support``) and total (``rows``) row counts for the distinct ``baskets`` and ``frequent`` tokens."""

    baskets: DataFrame
    frequent: DataFrame
    least_support: float
    store: Materializer

    def score(self, itemsets: DataFrame) -> DataFrame:
        """Count each itemset in ``tokens`` across all baskets and return the frequent ones with their confidence."""
        itemset_tokens = itemsets.select(
            "tokens", explode("tokens").alias("token")
        ).join(self.frequent, "token")
        index = self.store(
            itemset_tokens.groupBy("tokens").agg(
                min_by("token", struct("rows", "token")).alias("anchor")
            )
        )
        frequent_itemsets = _aggregate_support(
            _match_mined_rules(self.baskets, index),
            ["tokens", "anchor"],
            self.least_support,
        )
        return frequent_itemsets.withColumn("confidence", col("support") / col("rows"))


def _fp_growth(
    baskets: DataFrame, min_support_ratio: float, store: Materializer
) -> DataFrame:
    """Return itemsets meeting ``min_support_ratio`` in a ``basket`` column, weighting baskets by ``support``."""
    transactions = store(repeat_rows(baskets, "support"))
    fp_growth = FPGrowth(
        itemsCol="basket",
        minSupport=min_support_ratio * _ROUND_DOWN,
        numPartitions=get_parallelism(baskets),
    )
    return fp_growth.fit(transactions).freqItemsets.select(
        array_sort("items").alias("basket")
    )


def _mine_itemsets_levelwise(
    baskets: DataFrame,
    min_support_count: float,
    min_confidence: float,
    support_counts: _SupportCounts,
) -> Iterator[DataFrame]:
    """Yield scored itemsets of increasing size whose total support in ``baskets`` meets ``min_support_count``.

    An itemset is not extended once it meets ``min_confidence``, or if its last token filtered out no rows,
    because any longer rule would be subsumed by a shorter one.
    """
    prefixes = baskets.withColumns(
        {"tokens": array().cast("array<string>"), "rows": lit(float("inf"))}
    )
    extension_tokens = F.filter(
        "basket",
        lambda token: forall("tokens", lambda prefix_token: prefix_token < token),
    )
    while True:
        extensions = prefixes.withColumn("token", explode(extension_tokens))
        candidate_counts = extensions.groupBy(
            array_append("tokens", col("token")).alias("tokens")
        ).agg(F.sum("support").alias("support"), F.min("rows").alias("stem_rows"))
        candidates = support_counts.store(
            candidate_counts.filter(
                col("support") >= min_support_count * _ROUND_DOWN
            ).drop("support")
        )
        scored_df = support_counts.store(support_counts.score(candidates))
        yield scored_df
        is_extendable = (col("confidence") < min_confidence) & (
            col("rows") < col("stem_rows")
        )
        extendable_df = support_counts.store(
            scored_df.join(candidates, "tokens")
            .filter(is_extendable)
            .select("tokens", "anchor", "rows")
        )
        if extendable_df.isEmpty():
            return
        prefixes = _match_mined_rules(baskets, extendable_df)


def _match_mined_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of its ``basket``.

    The inverted index keys each rule by its rarest token only, which limits join fan-out on common tokens.
    """
    index = broadcast_if_small(rules, 2 * octet_length(array_join("tokens", " ")))
    candidates = df.withColumn("anchor", explode("basket")).join(index, "anchor")
    return candidates.filter(
        forall("tokens", lambda token: array_contains("basket", token))
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    The longest matching site ``rule`` determines the verdict. Otherwise, a URL is blocked if a mined rule matches.
    ``mined_rule`` is the highest-confidence match, with ties broken alphabetically. A null URL or one
    without ``://`` has an empty host and path and is allowed. A row's verdict depends only on its URL.
    """
    url = col("url")
    basket = array_sort(extract_url_tokens(url))
    baskets = (
        require_columns(pages, ["url"], "URL filtering")
        .select(basket.alias("basket"))
        .distinct()
    )
    sort_key = struct(
        (-col("confidence")).alias("doubt"),
        array_join("tokens", " & ").alias("mined_rule"),
    )
    best_matches = (
        _match_mined_rules(baskets, mined_rules)
        .groupBy("basket")
        .agg(F.min(sort_key).alias("best"))
    )
    join_key = array_join("basket", " ").alias("key")
    confidence = (-col("best.doubt")).alias("confidence")
    lookup_df = materialize(
        best_matches.select(join_key, "best.mined_rule", confidence), "url-matches"
    )

    site_match = match_site_rule(url, site_rules)
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    extra_bytes = 2 * octet_length("key")
    return join_lookup(
        pages, lookup_df, {"key": array_join(basket, " ")}, extra_bytes=extra_bytes
    ).withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": site_match["rule"],
            "verdict": coalesce(site_match["verdict"], mined_verdict),
        }
    )
