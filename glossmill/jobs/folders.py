"""Output folder layout for jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class JobFolders:
    """The subfolders of a job's output folder. A job never writes into one that already exists."""

    root: str

    @property
    def lines(self) -> str:
        """Path of the tab-separated output files."""
        return f"{self.root}/lines"

    @property
    def table(self) -> str:
        """Path of the typed Parquet output."""
        return f"{self.root}/table"

    @property
    def quarantine(self) -> str:
        """Path of the Parquet table of quarantined records and their rejection reasons."""
        return f"{self.root}/quarantine"
