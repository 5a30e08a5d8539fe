"""The declared data contract of the daily sales feed, and the panel's fixed periods."""

from __future__ import annotations

from dataclasses import dataclass, field

# Declared sales columns and their exact Spark SQL types.
SALES_TYPES: dict[str, str] = {
    "date_block_num": "int",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_price": "double",
    "item_cnt_day": "double",
}

# Inclusive value ranges of the declared sales columns.
SALES_RANGES: dict[str, tuple[float, float]] = {
    "date_block_num": (0, 33),
    "shop_id": (0, 59),
    "item_id": (0, 22169),
    "item_price": (0.07, 42980.0),
    "item_cnt_day": (0, 669),
}

# Row rules used to quarantine single sales lines. The id ranges of the contract are left out:
# ids are not dense once the catalog grows, so only their sign is checked.
ROW_RANGES: dict[str, tuple[float, float]] = {
    "date_block_num": (0, 33),
    "item_price": (0.07, 42980.0),
    "item_cnt_day": (0, 669),
}
ROW_NON_NEGATIVE: tuple[str, ...] = ("shop_id", "item_id")

FIRST_PERIOD = 0
LAST_HISTORY_PERIOD = 33
SCORING_PERIOD = LAST_HISTORY_PERIOD + 1

# Monthly targets are clamped into this range after summing.
TARGET_RANGE: tuple[float, float] = (0.0, 20.0)

# Panel key and target names.
PERIOD = "date_block_num"
SHOP = "shop_id"
ITEM = "item_id"
UNITS = "item_cnt_day"
PRICE = "item_price"
TARGET = "item_cnt_month"
CELL_KEYS = (PERIOD, SHOP, ITEM)


@dataclass(frozen=True)
class Contract:
    """Column types and inclusive ranges a table must satisfy, plus the table-wide switches.

    ``None`` for ``column_types`` or ``value_ranges`` means "learn it from data"
    (see ``operators.validate.infer_contract``); an empty mapping means "skip that check".
    """

    column_types: dict[str, str] | None = field(default_factory=lambda: dict(SALES_TYPES))
    value_ranges: dict[str, tuple[float, float]] | None = field(
        default_factory=lambda: dict(SALES_RANGES)
    )
    check_non_negative: bool | None = None
    check_missing: bool = True
    check_duplicates: bool = True

    @property
    def non_negative_enabled(self) -> bool:
        if self.check_non_negative is None:
            return bool(self.value_ranges)
        return self.check_non_negative


SALES_CONTRACT = Contract()
