"""Suffix array construction by grouping on Lyndon prefixes, without recursion or renaming.

Implements the algorithm from Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction"
(CPM 2016). It is sequential within a text, so it is vectorised across texts: each array operation processes one
suffix per text.
"""

import numpy as np

from tillbook.llm.arrays import offsets_to_parent_indices, run_offsets


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each byte string as positions in ``data``, delimited by the same ``offsets``."""
    n_texts = len(offsets) - 1
    # Terminate each text with a sentinel that is smaller than any byte.
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    offsets = offsets + np.arange(n_texts + 1)
    text_indices = offsets_to_parent_indices(offsets)

    keys = np.sort((text_indices << 9 | symbols) << 32 | np.arange(len(symbols)))
    order = keys.astype(np.int32)
    group_ids, previous_smaller = _group_by_lyndon_prefix(
        order, run_offsets(keys >> 32), offsets
    )
    _sort_within_groups(order, group_ids, previous_smaller, offsets)
    return np.delete(order - text_indices, offsets[:-1])


def _group_by_lyndon_prefix(
    order: np.ndarray, group_offsets: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine ``order`` in place from groups sharing a first symbol to groups sharing a longest Lyndon prefix.

    Groups are processed in descending order. Each suffix's prefix is appended to that of the nearest earlier suffix
    in a lower group (its previous smaller suffix), which then moves to a new group directly above its old one.
    Returns the group id and previous smaller suffix of every suffix.
    """
    n = len(order)
    suffix_to_slot, group_ids, previous_smaller = np.empty((3, n), np.int32)
    suffix_to_slot[order] = np.arange(n)
    # Initial group ids start at n, because a group created by a split uses the current slot as its id.
    group_ids[order] = n + offsets_to_parent_indices(group_offsets)
    last_slot = np.concatenate(
        [np.zeros(n), group_offsets[1:] - 1], dtype=np.int32, casting="unsafe"
    )
    split_group_ids = np.full(len(last_slot), n, np.int32)
    # Doubly linked list of the unprocessed suffixes, in text order.
    left = np.arange(-1, n - 1, dtype=np.int32)
    right = np.arange(1, n + 1, dtype=np.int32)

    sizes = np.diff(offsets)
    longest_first = np.argsort(-sizes)
    top_slots = offsets[1:][longest_first] - 1
    n_active = np.searchsorted(
        -sizes[longest_first], -np.arange(1, sizes.max(initial=0))
    )
    for step, n_texts in enumerate(n_active):
        slot = top_slots[:n_texts] - step
        suffix = _gather_indices(order, slot)
        current_group = group_ids.take(suffix)
        parent = _gather_indices(left, suffix)
        successor = _gather_indices(right, suffix)
        right[parent], left[successor] = successor, parent

        same_group_indices = np.flatnonzero(group_ids.take(parent) == current_group)
        while len(same_group_indices):
            parent[same_group_indices] = predecessor = left.take(
                parent[same_group_indices]
            )
            same_group_indices = same_group_indices[
                group_ids.take(predecessor) == current_group[same_group_indices]
            ]
        previous_smaller[suffix] = parent

        old_group = _gather_indices(group_ids, parent)
        new_group = split_group_ids.take(old_group)
        new_group = np.where(
            new_group <= last_slot.take(current_group), new_group, slot
        )
        split_group_ids[old_group] = group_ids[parent] = new_group
        boundary_slot = _gather_indices(last_slot, old_group)
        parent_slot = _gather_indices(suffix_to_slot, parent)
        last_slot[slot], last_slot[old_group] = boundary_slot, boundary_slot - 1
        displaced_suffix = _gather_indices(order, boundary_slot)
        order[parent_slot], suffix_to_slot[displaced_suffix] = (
            displaced_suffix,
            parent_slot,
        )
        order[boundary_slot], suffix_to_slot[parent] = parent, boundary_slot
    return group_ids, previous_smaller


def _sort_within_groups(
    order: np.ndarray,
    group_ids: np.ndarray,
    previous_smaller: np.ndarray,
    offsets: np.ndarray,
) -> None:
    """Finish sorting ``order`` in place by induced sorting, starting from the smallest suffix.

    Suffixes in a group differ only after their common prefix. For each suffix in turn, follow the previous-smaller
    pointers to the suffixes whose prefix ends just before it, and place each in the first free slot of its group.
    """
    first_slots = run_offsets(group_ids.take(order))[:-1]
    next_free_slot = np.empty(group_ids.max(initial=0) + 1, np.int32)
    next_free_slot[group_ids.take(order[first_slots])] = first_slots
    is_placed = np.zeros(len(order), bool)
    is_placed[offsets[1:] - 1] = True

    slot, end = offsets[:-1].copy(), offsets[1:]
    suffix = end - 2
    while len(slot):
        pending_indices = np.flatnonzero(~is_placed.take(suffix))
        pending_suffixes = suffix[pending_indices]
        pending_groups = _gather_indices(group_ids, pending_suffixes)
        target_slots = _gather_indices(next_free_slot, pending_groups)
        (
            order[target_slots],
            next_free_slot[pending_groups],
            is_placed[pending_suffixes],
        ) = (pending_suffixes, target_slots + 1, True)
        suffix[pending_indices] = previous_smaller.take(pending_suffixes)

        chain_ended = is_placed.take(suffix)
        slot += chain_ended
        suffix = np.where(chain_ended, order.take(slot, mode="clip") - 1, suffix)
        is_active = slot < end
        if not is_active.all():
            slot = slot[is_active]
            end = end[is_active]
            suffix = suffix[is_active]


def _gather_indices(table: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Gather entries from a narrow integer array, casting them to ``np.intp`` once for use as indices."""
    return table.take(positions).astype(np.intp)
