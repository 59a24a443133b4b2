"""Test that a Python worker releases memory to the OS when its task finishes."""

from pathlib import Path

import pyarrow as pa

from corate.llm.kernels import ragged


def get_resident_pages() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1])


def test_memory_freed_during_task_is_returned_to_os():
    batches = [pa.record_batch({"text": ["a"]})]
    list(ragged.split_batches_by_bytes(batches, "text"))
    baseline_rss = get_resident_pages()
    for _ in ragged.split_batches_by_bytes(batches, "text"):
        buffers = [b"x" * 50_000 for _ in range(2000)]
        rss_growth = get_resident_pages() - baseline_rss
        # Keep a few allocations alive so the heap is not trimmed automatically.
        buffers = buffers[::-50]
    assert get_resident_pages() - baseline_rss < rss_growth / 2
