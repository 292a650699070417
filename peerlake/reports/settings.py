"""Parameters of the standard reports. No report reads the system clock."""

from dataclasses import dataclass
from datetime import date, time, timedelta


@dataclass(frozen=True)
class ReportSettings:
    """The reporting date and the thresholds that the programme uses.

    Attributes:
        today: The reporting date.
        first_block, second_block: The blocks whose participation is compared.
        unstarted_blocks: Whether to compare the blocks even if nobody has started one of them.
        first_task, second_task, third_task: Tasks used to find peers who passed the first two but
            not the third.
        top_peers: Number of peers listed in the friendship rankings.
        lucky_run: Number of consecutive good checks required for a lucky day.
        good_percent: Rounded percentage of a task's maximum XP required for a good check.
        early_before, early_entries: Cutoff time for an early entry, and the minimum number of early
            entries for a peer to be reported.
        leaver_days, leaver_exits: Lookback window in days, and the exit count a peer must exceed.
        later_exits: Whether to include exits dated after the reporting date.
        absence: Total daily break time above which an absence counts as long.
    """

    today: date = date(2024, 11, 29)
    first_block: str = "A"
    second_block: str = "DO"
    unstarted_blocks: bool = False
    first_task: str = "C1_ByteKit"
    second_task: str = "C2_TextSlicer"
    third_task: str = "C3_RingBuffer"
    top_peers: int = 4
    lucky_run: int = 2
    good_percent: int = 80
    early_before: time = time(12)
    early_entries: int = 3
    leaver_days: int = 3
    leaver_exits: int = 3
    later_exits: bool = True
    absence: timedelta = timedelta(minutes=20)

    @property
    def yesterday(self) -> date:
        """The last day whose door log is complete."""
        return self.today - timedelta(days=1)


DEFAULT_SETTINGS = ReportSettings()
