"""Audit parameters with the defaults the checks were designed around."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class AuditParams:
    """Everything a run of the audit depends on.

    ``as_of`` is the run date; date-scoped checks look back ``days_back`` days
    from it. The codes describe how the ERP marks record kinds.
    """

    as_of: dt.date = dt.date(2024, 12, 31)
    days_back: int = 3
    min_delivery_id: int = 0
    # allocations.kind of a posting (books a document line) and of a reservation
    posting_kind: int = 37
    reservation_kind: int = 26
    # a price correction is a posting with this subkind and one of these exact flags
    correction_subkind: int = 89
    correction_flags: tuple[int, ...] = (16, 20)
    # stock_docs.subkind of a cancelled document
    cancelled_subkind: int = 0
    # stock_lines.flag bit of a kit line, which never has postings
    kit_mask: int = 4096
    # stock_lines.kind left out of the line-total reconciliation
    unreconciled_line_kind: int = 1
    money_scale: int = 2
    qty_scale: int = 3
    # issue-price test: |qty| must exceed min_abs_qty, gap per unit must exceed price_tolerance
    min_abs_qty: Decimal = Decimal("0.9")
    price_tolerance: Decimal = Decimal("0.2")
    # a line is a zero line when |qty| <= zero_qty and |unit_price| <= zero_price
    zero_qty: Decimal = Decimal("0.0001")
    zero_price: Decimal = Decimal("0.001")
    # report settings
    db_label: str | None = None
    force_notify: bool = False
    max_lines: int = 1000

    @classmethod
    def for_today(cls, **changes) -> "AuditParams":
        """Parameters for a run dated today (the nightly default)."""
        return cls(as_of=dt.date.today(), **changes)

    @property
    def cutoff(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.days_back)

    def at(self, as_of: dt.date) -> "AuditParams":
        return replace(self, as_of=as_of)

    def with_(self, **changes) -> "AuditParams":
        return replace(self, **changes)
