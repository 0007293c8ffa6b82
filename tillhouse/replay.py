"""Fixed run times that the built-in jobs use to replay the load history of a directory of raw tables.

Raw tables are append-only and every row has `loaded_at`, so the input of a past run can be reconstructed.
Replaying at fixed times makes the stateful jobs reproducible, including their audit columns.
"""

from datetime import date, datetime

from tillhouse.functions.dates import quarter_starts
from tillhouse.run import Run
from tillhouse.sources.raw import RawTables

JANUARY_2022 = datetime(2022, 1, 1, 6)
JULY_2022 = datetime(2022, 7, 1, 6)
JANUARY_2023 = datetime(2023, 1, 1, 6)
MID_JANUARY_2023 = datetime(2023, 1, 16)
FEBRUARY_2023_LOAD = datetime(2023, 2, 1, 5)
FEBRUARY_2023 = datetime(2023, 2, 1, 6)
HALF_YEARLY_RUN_TIMES = (JULY_2022, JANUARY_2023)
QUARTER_STARTS = quarter_starts(date(2020, 1, 1), JANUARY_2023.date())
QUARTERLY_RUN_TIMES = tuple(
    datetime.combine(day, JANUARY_2023.time()) for day in QUARTER_STARTS
)


def build_cumulative_runs(
    raw: RawTables, run_times: tuple[datetime, ...] = HALF_YEARLY_RUN_TIMES
) -> list[tuple[Run, RawTables]]:
    """Build runs that each read all rows loaded before their run time. The last run has no cutoff."""
    readers = [*(raw.loaded_before(run_time) for run_time in run_times[:-1]), raw]
    return [(Run(run_time), reader) for run_time, reader in zip(run_times, readers)]


def build_incremental_runs(
    raw: RawTables, run_times: tuple[datetime, ...] = HALF_YEARLY_RUN_TIMES
) -> list[tuple[Run, RawTables]]:
    """Build runs that each read the rows loaded since the previous run. Every row belongs to exactly one run."""
    first_run, *later_runs = build_cumulative_runs(raw, run_times)
    return [
        first_run,
        *(
            (run, reader.loaded_since(prev_time))
            for prev_time, (run, reader) in zip(run_times, later_runs)
        ),
    ]
