"""Pure-Python, day-by-day reference implementation for validating the set-based register plans."""

import hashlib
from collections import namedtuple
from datetime import date, timedelta
from fractions import Fraction

from watchbook.days import date_range

Event = namedtuple("Event", "key status incident watched listed filed")


def bucket(salt, key, num_buckets, byte_order="big"):
    return (
        int.from_bytes(hashlib.md5((salt + key).encode()).digest(), byte_order)
        % num_buckets
    )


def promotion_date(key, watch_date, byte_order="big"):
    return watch_date + timedelta(days=31 + bucket("pay:", key, 7, byte_order))


def watch_date_for_promotion(key, due_date):
    """Return the watch date that makes ``key`` due for promotion on ``due_date``."""
    return due_date - (promotion_date(key, due_date) - due_date)


def delisting_date(key, listing_date, byte_order="big"):
    if bucket("radp:", key, 10000, byte_order) >= 7000:
        return None
    return listing_date + timedelta(days=18 + bucket("radd:", key, 7, byte_order))


def _get_watch_dates(events, key, as_of=date.max):
    watches = (
        e for e in events if e.key == key and e.status == "SURVEILLANCE" and e.watched
    )
    return [watch.watched for watch in watches if watch.watched <= as_of]


def _get_listings(events, key, as_of):
    listings = (
        e for e in events if e.key == key and e.status == "INSCRIT" and e.listed
    )
    return [listing for listing in listings if listing.listed <= as_of]


def answer(events, key, as_of):
    if listings := _get_listings(events, key, as_of):
        latest = max(
            listings, key=lambda listing: (listing.listed, listing.watched or date.min)
        )
        return "INSCRIT", latest.watched, latest.listed
    watch_date = max(_get_watch_dates(events, key, as_of), default=None)
    return "SURVEILLANCE" if watch_date else "NON_INSCRIT", watch_date, None


def _get_due_promotions(events, day, byte_order="big"):
    watches = {
        (e.key, e.watched) for e in events if e.status == "SURVEILLANCE" and e.watched
    }
    due_watches = [
        watch for watch in watches if promotion_date(*watch, byte_order) == day
    ]
    return [
        Event(key, "INSCRIT", "PAIEMENT", watch_date, day, day)
        for key, watch_date in due_watches
        if watch_date == max(_get_watch_dates(events, key))
        and not _get_listings(events, key, day)
    ]


def _make_admission_event(key, incident, day):
    if incident == "PAIEMENT":
        return Event(key, "SURVEILLANCE", incident, day, None, day)
    return Event(key, "INSCRIT", incident, None, day, day)


def get_history_before(inscription, start_date):
    return [
        e
        for e in map(Event._make, inscription)
        if e.filed < start_date and e.key is not None
    ]


def expected_register_rows(
    inscription, admissions, requests, start_date, end_date, byte_order="big"
):
    """Return the union of the expected register rows for every day in the date range."""
    history = get_history_before(inscription, start_date)
    rows = []
    for day in date_range(start_date, end_date):
        promoted = _get_due_promotions(history, day, byte_order)
        admitted = [
            _make_admission_event(key, incident, day)
            for _, key, incident, admission_date, _ in set(admissions)
            if admission_date == day
            and key is not None
            and incident in ("PAIEMENT", "SURENDETTEMENT")
        ]
        for e in history:
            if (
                e.status == "INSCRIT"
                and e.listed
                and delisting_date(e.key, e.listed, byte_order) == day
            ):
                rows.append(
                    (
                        "radiation",
                        day,
                        e.key,
                        None,
                        e.incident,
                        None,
                        None,
                        e.listed,
                        day,
                    )
                )
        for _, key, request_date, _ in set(requests):
            if request_date == day and key is not None:
                status, watch_date, listing_date = answer(history + admitted, key, day)
                rows.append(
                    (
                        "consultation",
                        day,
                        key,
                        status,
                        None,
                        day,
                        watch_date,
                        listing_date,
                        None,
                    )
                )
        for e in promoted + admitted:
            rows.append(("inscription", day, *e[:3], None, e.watched, e.listed, None))
            history.append(e)
    return rows


def expected_intake_rows(
    inscription, consultation, candidates, start_date, end_date, daily_target=300
):
    """Return the ``inscription`` rows expected from running intake daily over the date range."""
    history, rows = get_history_before(inscription, start_date), []
    seen_keys = (
        {None}
        | {e.key for e in history}
        | {r[0] for r in consultation if r[-1] < start_date}
    )
    for day in date_range(start_date, end_date):
        events = _get_due_promotions(history, day)
        capacity = max(0, daily_target - len(events))
        eligible_keys = {
            key for _, key, candidate_date in candidates if candidate_date == day
        } - seen_keys
        ranked_keys = sorted(
            eligible_keys, key=lambda key: hashlib.md5(key.encode()).hexdigest()
        )
        for rank, key in enumerate(ranked_keys[:capacity]):
            is_direct = rank < round(Fraction(3 * capacity, 10))
            events.append(
                _make_admission_event(
                    key, "SURENDETTEMENT" if is_direct else "PAIEMENT", day
                )
            )
            seen_keys.add(key)
        history += events
        rows += events
    return rows


def expected_restated_rows(lake_rows, start_date, end_date):
    """Return all rows expected in the lake after restating each day of the range in order."""
    rows = [row for row in lake_rows if not start_date <= row[1] <= end_date]

    def get_events(date_predicate):
        matching_rows = (
            r for r in lake_rows if r[0] == "inscription" and date_predicate(r[1])
        )
        return [Event(*r[2:5], *r[6:8], r[1]) for r in matching_rows]

    history = [
        e
        for e in get_events(lambda filing_date: filing_date < start_date)
        if e.key is not None
    ]
    for day in date_range(start_date, end_date):
        retained = [
            e
            for e in get_events(day.__eq__)
            if (e.status, e.incident) != ("INSCRIT", "PAIEMENT")
        ]
        promoted = _get_due_promotions(history, day)
        for e in history:
            if (
                e.status == "INSCRIT"
                and e.listed
                and delisting_date(e.key, e.listed) == day
            ):
                rows.append(
                    (
                        "radiation",
                        day,
                        e.key,
                        None,
                        e.incident,
                        None,
                        None,
                        e.listed,
                        day,
                    )
                )
        history += [e for e in retained if e.key is not None]
        for _, _, key, _, _, request_date, *_ in (
            r for r in lake_rows if r[:2] == ("consultation", day)
        ):
            status, watch_date, listing_date = answer(
                history if request_date else [], key, request_date
            )
            rows.append(
                (
                    "consultation",
                    day,
                    key,
                    status,
                    None,
                    request_date,
                    watch_date,
                    listing_date,
                    None,
                )
            )
        history += promoted
        rows += [
            ("inscription", day, *e[:3], None, *e[3:5], None)
            for e in retained + promoted
        ]
    return rows
