"""Alerts for partners whose files stop coming, however the stream is cut into batches."""

import datetime
import random

import pytest

from tapline.streaming.silent_partners import note_arrivals, raised_alerts

START = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
ALLOWED = datetime.timedelta(hours=720)


def expected(rows):
    """Every silence, from looking at all arrivals at once."""
    clock, found = max(time for _, time in rows), set()
    for partner in {partner for partner, _ in rows}:
        times = sorted({time for name, time in rows if name == partner})
        for time, following in zip(times, [*times[1:], None]):
            if clock > time + ALLOWED and (following is None or following > time + ALLOWED):
                found.add((partner, time, time + ALLOWED))
    return found


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_alerts_do_not_depend_on_batches_or_reruns(spark, workdir, batches):
    draw = random.Random(6)
    hours = {"a": [0, 720, 1441, 1442, 4000], "b": [5, 725, 725], "": [draw.randrange(4000) for _ in range(12)], "c": [3999]}
    rows = sorted(((p, START + datetime.timedelta(hours=h)) for p, times in hours.items() for h in times), key=lambda row: row[1])
    size = -(-len(rows) // batches)
    for number in range(batches):
        part = [(f"uploads/{p}/x.csv" if p else "loose.csv", time) for p, time in rows[number * size : (number + 1) * size]]
        frame = spark.createDataFrame([*part, *part[:1], ("uploads/z/x.csv", None)], "file_name string, arrived_at timestamp")
        note_arrivals(frame, workdir, number)
        note_arrivals(frame, workdir, number)  # as after a stop
    utc = lambda time: time.astimezone(datetime.timezone.utc)
    got = [(row.partner, utc(row.last_arrival), utc(row.alert_at)) for row in raised_alerts(spark, workdir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)
