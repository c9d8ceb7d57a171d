"""The catalogue of collected instruments."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import create_map, lit, try_element_at

from ratewright.schemas import COLLECTED_MEASURES

MARKET = "market"
RATE = "rate"

# Display names of the measures that are computed instead of collected.
_DERIVED_DISPLAY_NAMES = {"kospi_volatility": "KOSPI_Volatility", "ird": "IRD"}


@dataclass(frozen=True)
class Instrument:
    """A feed code, the panel measure it populates, and its display name."""

    code: str
    measure_name: str
    display_name: str
    kind: str


@dataclass(frozen=True)
class Catalogue:
    """Reference data with one instrument per collected measure.

    The catalogue has a fixed size, so it is inlined into query plans as literals. This enables
    predicate pushdown on instrument codes and avoids a lookup join.
    """

    instruments: tuple[Instrument, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> Catalogue:
        """Load the instruments table and validate that each collected measure appears exactly once."""
        instruments_df = df.select("instrument", "measure_name", "display_name", "kind")
        instruments = [
            Instrument(*row)
            for row in instruments_df.coalesce(1).take(len(COLLECTED_MEASURES) + 1)
        ]
        measures = sorted(instrument.measure_name for instrument in instruments)
        if measures != sorted(COLLECTED_MEASURES):
            raise ValueError(
                f"Expected one instrument for each of {COLLECTED_MEASURES}, but found {measures}"
            )
        return cls(
            tuple(
                sorted(
                    instruments,
                    key=lambda instrument: COLLECTED_MEASURES.index(
                        instrument.measure_name
                    ),
                )
            )
        )

    def __iter__(self) -> Iterator[Instrument]:
        return iter(self.instruments)

    @property
    def measures(self) -> list[str]:
        """The panel measures that these instruments populate, in schema order."""
        return [instrument.measure_name for instrument in self]

    def of_kind(self, kind: str) -> Catalogue:
        """Return a catalogue filtered to ``MARKET`` or ``RATE`` instruments."""
        return Catalogue(
            tuple(instrument for instrument in self if instrument.kind == kind)
        )

    def lists(self, code: Column) -> Column:
        """Return a predicate that is true when ``code`` exactly matches a code in the catalogue."""
        return code.isin([instrument.code for instrument in self])

    def look_up(self, code: Column, attribute: str) -> Column:
        """Look up an instrument attribute by ``code``, returning null for unknown codes."""
        entries = [
            lit(value)
            for instrument in self
            for value in (instrument.code, getattr(instrument, attribute))
        ]
        return try_element_at(create_map(*entries), code)

    def display_names(self) -> dict[str, str]:
        """Map each measure, including derived measures, to its display name."""
        return {
            instrument.measure_name: instrument.display_name for instrument in self
        } | _DERIVED_DISPLAY_NAMES
