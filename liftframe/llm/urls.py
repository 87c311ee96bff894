"""URL classification by allow and block rules, falling back to gradient-boosted trees.

The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. The path runs
from there up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.functions.columns import alias_columns
from liftframe.llm.documents import sample_by_hash, text_or_empty
from liftframe.llm.scratch import TempTables, materialize_result

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, drug, advertising and spam sites.
BLOCKLIST_WORDS = (
    *("casino", "bet", "bets", "poker", "adult", "porn", "xxx", "pills", "viagra"),
    *("ads", "adserver", "spam"),
)

# Target-encoding a rarer suffix would mostly leak each example's own label to the model.
_MIN_SUFFIX_EXAMPLES = 20
_SUFFIX_LABEL_COUNTS = (1, 2)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The host concatenated with the path prefix."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlClassifier:
    """Gradient-boosted trees over lexical URL features and host suffix statistics."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float

    @classmethod
    def fit(
        cls, labelled_urls: DataFrame, max_examples: int = 50_000, num_trees: int = 12
    ) -> UrlClassifier:
        """Train on up to ``max_examples`` rows with ``url`` and boolean ``blocked`` columns.

        Rows with a null are dropped. If only one label occurs, it is predicted for every URL. If
        there are no examples, every URL is allowed.
        """
        valid_df = labelled_urls.select(
            "url", F.col("blocked").cast("double").alias("label")
        ).dropna()
        with TempTables() as temp_tables:
            examples = temp_tables.keep(
                _parse_urls(sample_by_hash(valid_df.distinct(), max_examples, "url"))
            )
            num_examples, blocked_share = examples.agg(
                F.count("*"), F.avg("label")
            ).first()
            suffix_stats = materialize_result(
                examples.select(
                    "label", F.explode(F.array(*_suffixes())).alias("suffix")
                )
                .groupBy("suffix")
                .agg(*alias_columns(examples=F.count("*"), rate=F.avg("label")))
                .filter(F.col("examples") >= _MIN_SUFFIX_EXAMPLES)
                .select(
                    "suffix",
                    (F.col("examples") / max(num_examples, 1)).alias("share"),
                    "rate",
                )
            )
            baseline = cls(None, suffix_stats, blocked_share or 0.0)
            if baseline.blocked_share in (0, 1):
                return baseline
            gbt = GBTClassifier(maxIter=num_trees, maxDepth=4, stepSize=0.3, seed=0)
            return cls(
                gbt.fit(temp_tables.keep(baseline._featured(examples))),
                suffix_stats,
                blocked_share,
            )

    def score(self, parsed_urls: DataFrame) -> DataFrame:
        """Add ``block_probability`` to a DataFrame with ``url``, ``host`` and ``path`` columns."""
        if self.trees is None:
            return parsed_urls.withColumn(
                "block_probability", F.lit(self.blocked_share)
            )
        probability = vector_to_array(F.col("probability"))[1].alias(
            "block_probability"
        )
        return self.trees.transform(self._featured(parsed_urls)).select(
            *parsed_urls.columns, probability
        )

    def _featured(self, parsed_urls: DataFrame) -> DataFrame:
        df, features = parsed_urls, list(lexical_features().values())
        for index, suffix in enumerate(_suffixes()):
            key_col, share_col, rate_col = (
                f"{name}_{index}" for name in self.suffixes.columns
            )
            # Safe to broadcast: at most one row per ten examples, and the example count is capped.
            suffix_stats = F.broadcast(self.suffixes.toDF(key_col, share_col, rate_col))
            df = df.join(suffix_stats, suffix == F.col(key_col), "left")
            features += [
                F.coalesce(share_col, F.lit(0)),
                F.coalesce(rate_col, F.lit(self.blocked_share)),
            ]
        vector = array_to_vector(
            F.array(*[feature.cast("double") for feature in features])
        )
        return df.select(*parsed_urls.columns, vector.alias("features"))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], classifier: UrlClassifier
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies, with ties going to the first. If no rule matches, ``rule``
    is null and the URL is blocked when its probability exceeds 0.5. Rows are classified
    independently, including duplicates, and other columns are ignored.
    """
    scored = classifier.score(_parse_urls(pages.select("page_id", "url")))
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    rule_matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                *alias_columns(rule=F.lit(rule.name), verdict=F.lit(rule.verdict))
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    model_verdict = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    fallback = F.struct(
        *alias_columns(rule=F.lit(None).cast("string"), verdict=model_verdict)
    )
    return scored.withColumn("decision", F.coalesce(*rule_matches, fallback)).select(
        "page_id", "host", "path", "decision.*", "block_probability"
    )


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Weakly label an unlabelled corpus: a ``url`` is ``blocked`` if its host has a listed word."""
    host_words = F.split("host", "[^a-z]+")
    is_blocked = F.arrays_overlap(host_words, F.lit(list(words)))
    return _parse_urls(pages.select("url").dropna()).select(
        "url", is_blocked.alias("blocked")
    )


def lexical_features() -> dict[str, Column]:
    """Return named feature expressions over the ``url``, ``host`` and ``path`` columns."""

    def count_matches(text: Column | str, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(col_name: str) -> Column:
        return count_matches(col_name, "[0-9]") / F.greatest(
            F.length(col_name), F.lit(1)
        )

    return {
        "length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "entropy": _char_entropy(F.col("url")),
        "host_entropy": _char_entropy(F.col("host")),
        "parameters": count_matches(
            F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1), "[^&]+"
        ),
    }


def _parse_urls(df: DataFrame) -> DataFrame:
    url = text_or_empty("url")
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"url": url, "host": lowercase_host, "path": path})


def _suffixes() -> list[Column]:
    """Return hashes of the host's last DNS label and of its last two labels."""
    return [
        F.xxhash64(F.lit(n), F.substring_index("host", ".", -n))
        for n in _SUFFIX_LABEL_COUNTS
    ]


def _char_entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's character distribution, in bits per character."""
    length = F.length(text)
    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    frequencies = F.transform(
        characters, lambda char: 1 - F.length(F.replace(text, char)) / length
    )
    return F.aggregate(frequencies, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
