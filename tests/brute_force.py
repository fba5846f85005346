"""Pure-Python reference implementation of the blame rule, for iterative jobs that have no reference SQL query."""

from collections import defaultdict
from itertools import count

from tests.support import query_with_specs

ENTITY_COLUMNS = {
    "cid": "peer_id",
    "ip": "relay_ip",
    "isp": "isp_label",
    "room": "room",
}


def load_records_by_hour(data_dir: str) -> dict:
    records = query_with_specs(
        "SELECT hour_start, peer_id, isp_label, relay_ip, room, bad FROM stored_records "
        "WHERE $present(peer_id) AND $present(relay_ip) AND $present(room)",
        data_dir,
    )
    return {
        hour: hour_df.to_dict("records")
        for hour, hour_df in records.groupby("hour_start")
    }


def _group_by_entity(records: list[dict], kind: str) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for record in records:
        groups[record[ENTITY_COLUMNS[kind]]].append(record)
    return groups


def _count_bad_records(records: list[dict]) -> int:
    return sum(record["bad"] for record in records)


def _compute_stage_blame(
    records: list[dict], member_kind: str, group_kind: str
) -> dict[tuple[str, str], list[dict]]:
    blamed = {}
    groups = _group_by_entity(records, group_kind)
    for member, member_records in _group_by_entity(records, member_kind).items():
        if _count_bad_records(member_records) == len(member_records):
            group = min(_group_by_entity(member_records, group_kind))
            if all(
                map(
                    _count_bad_records,
                    _group_by_entity(groups[group], member_kind).values(),
                )
            ):
                blamed[group_kind, group] = groups[group]
            else:
                blamed[member_kind, member] = member_records
    return blamed


def blame_to_fixpoint(records: list[dict]):
    """Apply the blame rule until convergence, yielding (kind, entity, pass number, record count, bad count)."""
    for pass_number in count(1):
        initial_count = len(records)
        for kinds in (("ip", "room"), ("cid", "isp")):
            for (kind, entity), entity_records in _compute_stage_blame(
                records, *kinds
            ).items():
                yield kind, entity, pass_number, len(
                    entity_records
                ), _count_bad_records(entity_records)
                records = [
                    record
                    for record in records
                    if record[ENTITY_COLUMNS[kind]] != entity
                ]
        if len(records) == initial_count:
            return


def greedy_picks(records: list[dict]):
    """Greedily cover the bad records, yielding (pick, kind, entity, record count, bad count, cumulative coverage)."""
    total_bad = _count_bad_records(records)
    for pick in range(1, 6):
        candidates = [
            (
                -_count_bad_records(entity_records),
                rank,
                entity,
                kind,
                len(entity_records),
            )
            for rank, kind in enumerate(ENTITY_COLUMNS)
            for entity, entity_records in _group_by_entity(records, kind).items()
            if 10 * _count_bad_records(entity_records) >= 9 * len(entity_records)
        ]
        if not candidates:
            return
        negated_bad_count, _, entity, kind, record_count = min(candidates)
        records = [
            record for record in records if record[ENTITY_COLUMNS[kind]] != entity
        ]
        yield pick, kind, entity, record_count, -negated_bad_count, 1 - _count_bad_records(
            records
        ) / total_bad
