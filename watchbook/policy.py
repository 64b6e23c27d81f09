"""Business rule parameters for the register."""

from __future__ import annotations

from dataclasses import dataclass

BYTE_ORDERS = ("big", "little")


@dataclass(frozen=True)
class Policy:
    """Delays, rates and daily volumes.

    Attributes:
        promotion_delay: Minimum and maximum days from a watch to its promotion.
        delisting_delay: Minimum and maximum days from a listing to its delisting.
        delisting_rate: Fraction of clients that are eventually delisted.
        daily_events: Target number of register events per day, including promotions.
        direct_share: Fraction of daily admissions that are listed without a watch.
        daily_lookups: Number of control lookups sampled per day.
        known_share: Fraction of control lookups sampled from known clients.
        byte_order: Endianness used to convert a key's digest to an integer. Changing it changes
            client delays, so it should stay fixed for the lifetime of a lake.
    """

    promotion_delay: tuple[int, int] = (31, 37)
    delisting_delay: tuple[int, int] = (18, 24)
    delisting_rate: float = 0.70
    daily_events: int = 300
    direct_share: float = 0.30
    daily_lookups: int = 1000
    known_share: float = 0.60
    byte_order: str = "big"

    def __post_init__(self) -> None:
        for min_days, max_days in (self.promotion_delay, self.delisting_delay):
            if not 1 <= min_days <= max_days:
                raise ValueError(
                    f"a delay must be a range of whole days from 1: {min_days}-{max_days}"
                )
        for share in (self.delisting_rate, self.direct_share, self.known_share):
            if not 0 <= share <= 1:
                raise ValueError(f"a share must lie between 0 and 1: {share}")
        if min(self.daily_events, self.daily_lookups) < 1:
            raise ValueError("daily volumes must be positive")
        if self.byte_order not in BYTE_ORDERS:
            raise ValueError(
                f"byte_order must be one of {BYTE_ORDERS}: {self.byte_order!r}"
            )


DEFAULT_POLICY = Policy()
