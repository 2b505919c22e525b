"""Helpers for testing streaming jobs."""

from pathlib import Path

from topicmill.streaming.job import StreamJob


def delete_last_checkpoint_commit(job: StreamJob) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(job.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
