"""Study configuration: the offence type, time zone and date ranges to analyse."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from blotter.functions.localtime import local_midnight, to_local


@dataclass(frozen=True)
class Study:
    """Settings shared by all jobs. Dates and years are in local time, and start dates are inclusive.

    Attributes:
        offence: the `primary_type` to count, matched exactly.
        zone: time zone used to derive days, hours and months.
        history_since: start date of the source data.
        counts_since: start date of the hourly counts, and therefore of the explanatory model.
        profile_since: start date of the dashboard's incident list and heat maps.
        as_of: report date, defaulting to today. Its year is the forecast year.
        rate_span: number of complete years before the forecast year used to compute rates and hot spots.
        seed: seed for all random operations.
    """

    offence: str = "HOMICIDE"
    zone: str = "US/Central"
    history_since: date = date(2001, 1, 1)
    counts_since: date = date(2010, 1, 1)
    profile_since: date = date(2015, 1, 1)
    as_of: date = field(default_factory=date.today)
    rate_span: int = 5
    seed: int = 0

    @property
    def rate_years(self) -> range:
        return range(self.as_of.year - self.rate_span, self.as_of.year)

    def is_offence(self) -> Column:
        return col("primary_type") == self.offence

    def local_time(self) -> Column:
        """Return the incident's `date` as local wall-clock time."""
        return to_local(col("date"), self.zone)

    def offences_since(self, day: date) -> Column:
        """Match offences on or after `day`. Converting the cutoff instead of the column allows predicate pushdown."""
        return self.is_offence() & (col("date") >= local_midnight(day, self.zone))

    def offences_before(self, day: date) -> Column:
        return self.is_offence() & (col("date") < local_midnight(day, self.zone))

    def offences_in(self, years: range) -> Column:
        return self.offences_since(date(years.start, 1, 1)) & self.offences_before(
            date(years.stop, 1, 1)
        )


# Default study for jobs called from Python. The report date is fixed to make results reproducible.
HOMICIDES = Study(as_of=date(2020, 3, 31))
