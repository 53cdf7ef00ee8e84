"""Caller-supplied run configuration."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Any

from clipscribe.errors import SetupError
from clipscribe.operators.recognition import Concurrency
from clipscribe.recognizers.protocol import Recognizer


@dataclass(frozen=True)
class Settings:
    """Job selection, speech recognition and timestamp settings for a cycle.

    Attributes:
        recognizer: Speech recognizer factory, called once by each task that needs one.
        project_types: Project types to process; ``None`` means all types.
        run_time: Naive timestamp written to changed rows; ``None`` uses the current UTC time.
        one_per_master: Select only the lowest-numbered pending job per master instead of all.
        max_concurrent_calls: Maximum number of concurrent recognizer calls across the cluster.
        calls_per_task: Concurrent calls per task. Increase it for a remote recognizer, which
            would otherwise leave a core idle; the recognizer must then be thread-safe.
        wave_clips: Maximum number of clips recognized per batch before the results are saved. An
            interrupted run reprocesses at most one batch.
        download: Fetches a URL's content. If unset, audio is read from ``audio_files``.
        known_texts: Output folder of ``recognize_distinct_audio``, used as a transcript cache.
            Stored audio that was recognized there is not sent to the recognizer again.
    """

    recognizer: Callable[[], Recognizer] | None = None
    project_types: tuple[str, ...] | None = None
    run_time: datetime | None = None
    one_per_master: bool = True
    max_concurrent_calls: int | None = None
    calls_per_task: int = 1
    wave_clips: int = Concurrency().wave_clips
    download: Callable[[str], bytes] | None = None
    known_texts: str | None = None

    def __post_init__(self) -> None:
        if self.run_time and self.run_time.tzinfo:
            raise SetupError(
                "run_time must have no time zone, like the times in the tables"
            )
        if self.download and self.known_texts:
            raise SetupError(
                "known_texts applies to stored audio and cannot go with download"
            )
        for name in ("max_concurrent_calls", "calls_per_task", "wave_clips"):
            if (limit := getattr(self, name)) is not None and limit < 1:
                raise SetupError(f"{name} must be at least 1")

    def but(self, **overrides: Any) -> "Settings":
        return replace(self, **overrides)

    def required_recognizer(self) -> Callable[[], Recognizer]:
        if self.recognizer is None:
            raise SetupError("this job needs a recognizer")
        return self.recognizer

    def concurrency(self) -> Concurrency:
        return Concurrency(
            self.max_concurrent_calls, self.calls_per_task, self.wave_clips
        )

    def now(self) -> datetime:
        return self.run_time or datetime.now(UTC).replace(tzinfo=None)

    def identity(self) -> dict[str, str]:
        """Return the settings that must not change when a run is restarted."""
        names = ("project_types", "run_time", "one_per_master")
        return {name: str(getattr(self, name)) for name in names}


_default: Settings | None = None


def configure(settings: Settings | None) -> None:
    """Set the process-wide default settings for jobs; ``None`` clears them."""
    global _default
    _default = settings


def get_settings() -> Settings:
    """Return the settings passed to ``configure``. There is no built-in default."""
    if _default is None:
        raise SetupError(
            "pass settings to the job, or call clipscribe.settings.configure first"
        )
    return _default
