"""Run configuration: date ranges and load options."""

from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Literal

from starloom.functions.dates import DayRange

_DEFAULT_RUN_DATE = date(2020, 2, 6)


@dataclass(frozen=True)
class Settings:
    """Run parameters. Jobs read dates from here, never from the system clock, so runs are reproducible.

    Attributes:
        run_date: The warehouse's as-of date. Ongoing statuses extend through this date.
            If set explicitly, loads ignore extracts and enrollment events delivered later; see ``known_through``.
        report_year: The year covered by the daily snapshots and annual reports.
        first_enrollment_year: Enrollment events before this year are excluded.
        employment_since: Employment events before this date are excluded.
        incidents_since: Incidents before this date are excluded.
        visits_since: Site visits before this date are excluded.
        quality_form_id: The id of the review form used for regular quality visits.
        corrected_history: Enable all corrections when merging SCD Type 2 dimensions; see ``Scd2``.
        fact_versions: Store a fact row for ``"all"`` versions of its dimension members, or only the ``"current"`` one.
    """

    run_date: date = _DEFAULT_RUN_DATE
    report_year: int = 2019
    first_enrollment_year: int = 2014
    employment_since: date = date(1988, 1, 1)
    incidents_since: date = date(2006, 1, 1)
    visits_since: date = date(2016, 1, 1)
    quality_form_id: int = 1
    corrected_history: bool = False
    fact_versions: Literal["all", "current"] = "all"

    def __str__(self) -> str:
        return " ".join(f"{name}={value}" for name, value in asdict(self).items())

    def for_night(self, run_date: date) -> "Settings":
        """Return a copy with ``run_date`` treated as explicitly set, even if it equals the default."""
        return replace(self, run_date=date(run_date.year, run_date.month, run_date.day))

    @property
    def known_through(self) -> date | None:
        """The inclusive delivery cutoff for a load: the run date if explicitly set, otherwise ``None`` (no cutoff)."""
        return None if self.run_date is _DEFAULT_RUN_DATE else self.run_date

    @property
    def report_days(self) -> DayRange:
        """The date range of the daily enrollment snapshot: the report year."""
        return DayRange.years(self.report_year, self.report_year)

    @property
    def employment_days(self) -> DayRange:
        """The date range of the daily employment snapshot: the report year and the previous year."""
        return DayRange.years(self.report_year - 1, self.report_year)

    @property
    def enrollment_years(self) -> DayRange:
        """The date range of the enrollment log in full calendar years, through the report year."""
        return DayRange.years(self.first_enrollment_year, self.report_year)

    @property
    def enrollment_to_date(self) -> DayRange:
        """The date range of the enrollment log, through the run date."""
        return DayRange(self.enrollment_years.first, self.run_date)

    @property
    def incident_days(self) -> DayRange:
        """The date range used to filter incidents."""
        return DayRange(self.incidents_since, self.run_date)

    @property
    def visit_days(self) -> DayRange:
        """The date range used to filter site visits."""
        return DayRange(self.visits_since, self.run_date)


DEFAULT_SETTINGS = Settings()
