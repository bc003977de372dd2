"""Monotonically increasing batch numbers, persisted in a folder."""

from bisect import bisect_left
from threading import Lock

from renalflow.sources.folder import Folder

# A rename can overwrite its target on a local file system, so serialize allocation across threads.
_ALLOCATION_LOCK = Lock()


def get_or_allocate_batch_number(folder: Folder, batch_id: str) -> int:
    """Return the batch's existing number, or allocate one higher than all previous numbers.

    A number is reserved by publishing a file with that name, which only one writer can do.
    """
    mapping_path = f"by_batch/{batch_id}"
    with _ALLOCATION_LOCK:
        while not folder.exists(mapping_path):
            number = _find_next_free_number(folder)
            try:
                folder.write_text(f"by_number/{number}", batch_id)
            except FileExistsError:
                if folder.exists(f"by_number/{number}"):
                    continue
                raise
            folder.write_text(mapping_path, str(number))
    return int(folder.read_text(mapping_path))


def _find_next_free_number(folder: Folder) -> int:
    """Find the next number by exponential search; numbers have no gaps, so no listing is needed."""

    def is_free(number: int) -> bool:
        return not folder.exists(f"by_number/{number}")

    upper_bound = 0
    while not is_free(upper_bound):
        upper_bound = 2 * upper_bound + 1
    return bisect_left(range(upper_bound), True, key=is_free)
