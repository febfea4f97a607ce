"""URL filtering using manual site rules and association rules mined from labelled data.

FP-growth finds frequent token itemsets among the URLs labelled bad. Each itemset is then counted over all
labelled URLs, and those that meet the support and confidence thresholds become rules. Rules are matched through
an inverted index: a URL is only checked against rules whose rarest token it contains.

FP-growth enumerates every subset of a frequent basket, so its cost doubles with each token. Long URLs are
therefore mined level-wise instead, adding one token at a time and pruning candidates that cannot become a rule.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from caseflow.errors import InvalidSettingError
from caseflow.functions.numbers import compare_ratio
from caseflow.functions.sql import evaluated_once, literal, named_columns
from caseflow.llm.records import unwrap_records, wrap_records
from caseflow.llm.text_sql import lower_words
from caseflow.operators.joins import LookupTable
from caseflow.operators.scalars import collect_global_aggregates
from caseflow.storage.scratch import keeps_only_result, materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = literal(r"://([^/?#]*)([^?#]*)([^#]*)")

_BASKET_DIGEST = "unhex(md5(array_join(tokens, ' ')))"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path together, such as 'example.net/en/'."""
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    Attributes:
        min_support: Minimum fraction of bad URLs that must contain the itemset.
        min_count: Minimum number of bad URLs that must contain it. Guards against spurious rules in small samples.
        min_confidence: Minimum fraction of bad URLs among the labelled URLs that contain it.
        max_length: Maximum number of tokens in a rule.
        basket_tokens: URLs with more frequent tokens than this bypass FP-growth. Does not affect the results.
    """

    min_support: float = 0.002
    min_count: int = 5
    min_confidence: float = 0.7
    max_length: int = 3
    basket_tokens: int = 12

    def __post_init__(self) -> None:
        if not (0 < self.min_support <= 1 and 0 < self.min_confidence <= 1):
            raise InvalidSettingError(
                "support and confidence must lie above 0 and at most at 1"
            )
        if not 1 <= self.max_length <= self.basket_tokens:
            raise InvalidSettingError("a rule must have a token, and fit in a basket")


def url_host(url: str) -> str:
    """Return SQL for the ASCII-lowercased host: the text after the first '://' up to '/', '?' or '#', or '' if absent."""
    host = f"coalesce(regexp_extract({url}, {_URL_PARTS_PATTERN}, 1), '')"
    return f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def url_path(url: str) -> str:
    """Return SQL for the path: the text after the host up to '?' or '#', or '' if absent."""
    return f"coalesce(regexp_extract({url}, {_URL_PARTS_PATTERN}, 2), '')"


def url_tokens(url: str) -> str:
    """Return SQL for a URL's distinct alphabetic tokens, each prefixed with its URL component, as in 'host:casino'."""
    token_exprs = [
        f"transform({lower_words(f'regexp_extract({url}, {_URL_PARTS_PATTERN}, {group})', r'\p{L}+')}, it -> '{part}:' || it)"
        for group, part in enumerate(("host", "path", "query"), start=1)
    ]
    return f"sort_array(array_distinct(concat({', '.join(token_exprs)})))"


def _build_postings(baskets: DataFrame) -> DataFrame:
    """Explode distinct ``baskets`` into one row per ``token``.

    The ``tokens`` array is replaced by its digest, ``basket``, to avoid copying a long URL's array to every row.
    """
    keyed = baskets.selectExpr("*", evaluated_once(basket=_BASKET_DIGEST))
    return keyed.selectExpr("* EXCEPT (tokens)", "explode(tokens) AS token")


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` in the distinct ``baskets`` to every rule whose ``items`` are a subset of its ``tokens``."""
    postings = _build_postings(baskets)
    candidates = LookupTable(rules, ["index_token"]).attach(
        postings.withColumnRenamed("token", "index_token"), "inner"
    )
    matched_items = candidates.selectExpr("*", "explode(items) AS token").join(
        postings, ["basket", "token"], "semi"
    )
    return (
        matched_items.groupBy(*candidates.columns)
        .count()
        .filter("count = size(items)")
        .drop("count")
    )


class _RuleMiner:
    """Mines association rules from the tokens that are frequent in bad URLs.

    An itemset either occurs in a long bad URL or gets all its support from short ones, so FP-growth and
    the level-wise search together find every minimal rule.
    """

    def __init__(self, labelled: DataFrame, mining: MiningConfig):
        self._mining = mining
        baskets = labelled.groupBy("tokens").agg(
            *named_columns(urls="count(*)", bad="count_if(is_bad)")
        )
        self._baskets = materialize(baskets, "baskets")
        bad_urls = labelled.filter("is_bad")
        self._least = max(mining.min_count, mining.min_support * bad_urls.count(), 1)
        self._frequent = LookupTable(
            self._baskets.selectExpr("explode(tokens) AS token", "urls", "bad")
            .groupBy("token")
            .agg(*named_columns(token_urls="sum(urls)", token_bad="sum(bad)"))
            .filter(f"token_bad >= {literal(self._least)}"),
            ["token"],
        )
        frequent_tokens = self._frequent.matching(
            bad_urls.selectExpr("row_id", "explode(tokens) AS token")
        )
        transactions = frequent_tokens.groupBy("row_id").agg(
            *named_columns(tokens="sort_array(collect_list(token))")
        )
        self._transactions = materialize(transactions.select("tokens"), "transactions")
        self._is_short = f"size(tokens) <= {mining.basket_tokens}"
        self._short_urls, self._long_urls = collect_global_aggregates(
            self._transactions,
            short=f"count_if({self._is_short})",
            long=f"count_if(NOT {self._is_short})",
        )

    def _supported(self, itemsets: DataFrame) -> DataFrame:
        """Count itemsets over all labelled URLs and keep those that meet the minimum ``support``.

        ``is_promising`` marks itemsets that occur in at least one basket meeting the confidence threshold.
        Without such a basket, no superset can meet the threshold either.
        """
        items = self._frequent.attach(
            itemsets.selectExpr("*", "explode(items) AS token"), "inner"
        )
        indexed = items.groupBy(*itemsets.columns).agg(
            *named_columns(index_token="min(struct(token_urls, token)).token")
        )
        metrics = named_columns(
            support="sum(bad)",
            matched="sum(urls)",
            is_confident=compare_ratio(
                "sum(bad)", "sum(urls)", ">=", self._mining.min_confidence
            ),
            is_promising=f"any({compare_ratio('bad', 'urls', '>=', self._mining.min_confidence)})",
        )
        itemset_stats = (
            _match_rules(self._baskets, indexed).groupBy(*indexed.columns).agg(*metrics)
        )
        return itemset_stats.filter(f"support >= {literal(self._least)}")

    def _in_short_urls(self) -> DataFrame:
        itemsets = self._transactions.filter(self._is_short).toDF("items")
        if self._short_urls:
            num_partitions = int(
                itemsets.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            miner = FPGrowth(
                minSupport=min((self._least - 1e-6) / self._short_urls, 1.0),
                numPartitions=num_partitions,
            )
            itemsets = miner.fit(itemsets).freqItemsets.filter(
                f"size(items) <= {self._mining.max_length}"
            )
        return self._supported(itemsets.selectExpr("sort_array(items) AS items"))

    def _in_long_urls(self) -> Iterator[DataFrame]:
        """Yield frequent itemsets level by level, extending each prefix with a later-sorting token from the same URL.

        A prefix is pruned if it is already a rule or its last token excluded no URL, since a shorter rule would suffice.
        """
        if not self._long_urls:
            return
        long_baskets = materialize(
            self._transactions.filter(f"NOT {self._is_short}").distinct(), "long"
        )
        postings = _build_postings(long_baskets)
        candidates = postings.selectExpr(
            "array(token) AS items", "bigint(NULL) AS stem_matched"
        )
        while True:
            itemset_stats = materialize(self._supported(candidates.distinct()), "grown")
            yield itemset_stats
            prefixes = itemset_stats.filter(
                f"""size(items) < {self._mining.max_length} AND is_promising AND NOT is_confident
                AND NOT matched <=> stem_matched"""
            )
            if prefixes.isEmpty():
                return
            candidates = (
                _match_rules(
                    long_baskets, prefixes.select("items", "index_token", "matched")
                )
                .join(postings, "basket")
                .filter("token > array_max(items)")
                .selectExpr(
                    "array_append(items, token) AS items", "matched AS stem_matched"
                )
            )

    def confident(self) -> DataFrame:
        """Return rules that meet the support and confidence thresholds, including every minimal rule."""
        rules = [
            itemset_stats.filter("is_confident").select(
                "items", "index_token", "support", "matched"
            )
            for itemset_stats in (self._in_short_urls(), *self._in_long_urls())
        ]
        distinct_rules = reduce(DataFrame.union, rules).distinct()
        return distinct_rules.selectExpr(
            "* EXCEPT (matched)", "support / matched AS confidence"
        )


@keeps_only_result
def mine_rules(labels: DataFrame, mining: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine blocking rules from rows of ``url`` and ``is_bad``.

    Unlabelled rows are ignored, and duplicate rows are each counted. A rule is dropped if a shorter rule
    subsumes it. All tokens are used regardless of URL length. The result is empty if no rows are labelled bad.

    Returns:
        One row per rule, with its sorted tokens as ``items``, its ``index_token``, its ``support`` in bad URLs
        and its ``confidence``.
    """
    tokenized = labels.filter("is_bad IS NOT NULL").select(
        "is_bad",
        *named_columns(
            tokens=url_tokens("url"), row_id="monotonically_increasing_id()"
        ),
    )
    rules = materialize(
        _RuleMiner(materialize(tokenized, "labelled"), mining).confident(), "rules"
    )
    redundant = _match_rules(
        rules.selectExpr("items AS tokens", "items AS longer"), rules
    ).filter("items <> longer")
    return rules.join(redundant.selectExpr("longer AS items"), "items", "anti")


def _match_site_rule(site_rules: Sequence[SiteRule]) -> str:
    """Return SQL for the name and verdict of the longest rule matching ``host`` and ``path``. Block rules win ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in site_rules):
        raise InvalidSettingError(f"a verdict is '{ALLOW}' or '{BLOCK}'")
    match_exprs = [
        f"""if(endswith('.' || host, {literal("." + rule.host)}) AND startswith(path, {literal(rule.path)}),
            named_struct('name', {literal(rule.name)}, 'verdict', '{rule.verdict}'), NULL)"""
        for rule in sorted(
            site_rules,
            key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name),
        )
    ]
    return f"coalesce({', '.join([*match_exprs, 'cast(NULL AS struct<name: string, verdict: string>)'])})"


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Classify each ``url``: use its site rule's verdict if any, else 'block' if a mined rule matches, else 'allow'.

    A URL that is null or lacks '://' has an empty host and path, and is allowed. Duplicate rows are preserved, and
    empty input produces empty output. Mined rules are matched once per distinct token set.

    Returns:
        ``pages`` with these columns added or replaced: ``host``, ``path``, the site ``rule`` or null,
        ``verdict``, and the highest-confidence ``mined_rule`` (first by name on a tie) with its ``confidence``.
    """
    baskets = materialize(
        pages.selectExpr(f"{url_tokens('url')} AS tokens").distinct(), "baskets"
    )
    best_rule = "min(struct(-confidence AS doubt, array_join(items, ' & ') AS name))"
    blocked = LookupTable(
        _match_rules(baskets, mined_rules)
        .groupBy("basket")
        .agg(*named_columns(mined=best_rule)),
        ["basket"],
    )
    parsed = wrap_records(pages, url="url").selectExpr(
        "*",
        evaluated_once(
            host=url_host("url"), path=url_path("url"), tokens=url_tokens("url")
        ),
    )
    return unwrap_records(
        blocked.attach(
            parsed.select(
                "*",
                *named_columns(
                    basket=_BASKET_DIGEST, site=_match_site_rule(site_rules)
                ),
            )
        ),
        host="host",
        path="path",
        rule="site.name",
        verdict=f"coalesce(site.verdict, if(mined IS NULL, '{ALLOW}', '{BLOCK}'))",
        mined_rule="mined.name",
        confidence="-mined.doubt",
    )
