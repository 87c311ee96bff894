"""Per-variant funnel and revenue totals, updated incrementally from the event and order streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.design import ADD_TO_CART, PRODUCT_VIEW, PURCHASE
from liftframe.functions.columns import to_indicator, alias_columns
from liftframe.functions.display import rounded_ratio
from liftframe.incremental.user_outcomes import get_order_log
from liftframe.operators.frames import union_all
from liftframe.operators.model.outcomes import get_user_profiles, step_indicators
from liftframe.operators.model.summaries import BY_VARIANT
from liftframe.sources.schemas import ASSIGNMENTS
from liftframe.sources.state_tables import KeyedTable
from liftframe.sources.workspace import run_concurrently
from liftframe.streaming.job import StreamJob

_STEPS = {"product_views": PRODUCT_VIEW, "carts": ADD_TO_CART, "purchasers": PURCHASE}
_COUNT_COLUMNS = ("users", *_STEPS)
_MEASURES_SCHEMA = (
    "users long, product_views long, carts long, purchasers long, revenue decimal(28,2)"
)
_ENTRIES_SCHEMA = "user_id string, experiment_id string, variant string, units long"


class LiveSummary(StreamJob):
    """Maintains per-variant totals. Takes the event stream and the order stream, in that order.

    Per-user state is stored in ``standing``: ``users`` and the funnel steps are 0/1 indicators,
    and ``revenue`` is excluded from the totals until the user's first event. Each batch retracts
    its users' previous state from the totals and adds their updated state, so the totals are never
    recomputed. Users and assignments must therefore not change while the state directory is in use.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        users: DataFrame,
        assignments: DataFrame,
    ) -> None:
        super().__init__(spark, state_dir)
        self._users = users
        self._assignments = assignments
        user_schema = f"user_id string, {_MEASURES_SCHEMA}"
        variant_schema = f"experiment_id string, variant string, {_MEASURES_SCHEMA}"
        self.orders = get_order_log(self.store)
        self.standing = KeyedTable(self.store, "standing", user_schema, ["user_id"])
        self.summary = KeyedTable(
            self.store, "summary", variant_schema, BY_VARIANT, by=()
        )
        self.entries = KeyedTable(
            self.store, "entries", _ENTRIES_SCHEMA, ["user_id", *BY_VARIANT]
        )

    def prepare(self, events: DataFrame, orders: DataFrame) -> DataFrame:
        combined = union_all([events.select("user_id", "event_name"), orders])
        return combined.filter(F.isnotnull("user_id"))

    def merge(self, rows: DataFrame) -> None:
        if self.standing.is_empty:
            new_state, assignment_counts = run_concurrently(
                self.store.spark, lambda: self._restate(rows), self._store_entries
            )
            deltas = _signed_contribution(new_state, 1)
        else:
            new_state = self._restate(rows)
            old_state = self.standing.matching(new_state, committed=True)
            deltas = union_all(
                [
                    _signed_contribution(new_state, 1),
                    _signed_contribution(old_state, -1),
                ]
            )
            assignment_counts = self.entries.matching(new_state, on=["user_id"])
        weighted = [
            (F.col(name) * F.col("units")).alias(name)
            for name in (*_COUNT_COLUMNS, "revenue")
        ]
        self.summary.merge(
            deltas.join(assignment_counts, "user_id").select(*BY_VARIANT, *weighted)
        )

    def result(self) -> DataFrame:
        return self.summary.read().select(
            *BY_VARIANT,
            *_COUNT_COLUMNS,
            rounded_ratio("purchasers", "users", places=4).alias("conversion_rate"),
            F.col("revenue").cast("double"),
        )

    def _restate(self, rows: DataFrame) -> DataFrame:
        """Merge a batch into the per-user state and return the changed rows."""
        is_event = F.isnull("order_id")
        new_orders = self.orders.admit(rows.filter(~is_event), "order_id")
        updates = step_indicators(
            union_all([rows.filter(is_event), new_orders]), _STEPS
        ).select(
            "user_id",
            *_STEPS,
            *alias_columns(
                users=to_indicator(is_event), revenue=F.zeroifnull("revenue")
            ),
        )
        return self.standing.merge(updates, **dict.fromkeys(_COUNT_COLUMNS, F.max))

    def _store_entries(self) -> DataFrame:
        """Store distinct assignment counts per known user and variant, for lookup by all batches."""
        deduplicated = self._assignments.select(*ASSIGNMENTS.schema.names).distinct()
        counts = deduplicated.groupBy(*self.entries.keys).agg(
            F.count("*").alias("units")
        )
        return self.entries.upsert(
            counts.join(get_user_profiles(self._users), "user_id")
        )


def _signed_contribution(user_state: DataFrame, sign: int) -> DataFrame:
    signed = {name: F.col(name) * sign for name in (*_COUNT_COLUMNS, "revenue")}
    return user_state.filter(F.col("users") == 1).withColumns(signed)
