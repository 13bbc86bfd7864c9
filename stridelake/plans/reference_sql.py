"""Reference SQL (DuckDB dialect) stating what the published queries return.

Each entry of ``REFERENCE_SQL`` is one self-contained statement over the
landed tables registered as views under their own names, with the report
parameters inlined. The shared steps (clean samples, merged profiles, current
documents) are written once below as CTE text and composed into each
statement. The test suite runs them in DuckDB and compares the results with
the Spark queries of the same name.
"""

from __future__ import annotations

AS_OF = "DATE '2026-01-04'"
READINESS_DATE = "DATE '2026-01-03'"
ISO = r"'\d{4}-\d{2}-\d{2}'"


def iso_date(text: str) -> str:
    """A yyyy-mm-dd text as a date, NULL when not a valid date."""
    return f"(CASE WHEN regexp_full_match({text}, {ISO}) THEN try_cast({text} AS DATE) END)"


def file_date(name: str) -> str:
    return iso_date(f"regexp_extract({name}, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1)")


_DOUBLES = (
    "distance", "enhanced_speed", "power", "step_length", "vertical_oscillation",
    "vertical_ratio", "stance_time", "temperature", "enhanced_altitude",
)

_SAMPLE_MEASURES = ("heart_rate", "cadence", *_DOUBLES, "source_file")

SAMPLES = (
    "samples AS (SELECT athlete_id, activity_id, \"timestamp\" AS ts, heart_rate, cadence, "
    + ", ".join(_DOUBLES)
    + ", source_file FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id, activity_id, \"timestamp\" ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _SAMPLE_MEASURES)
    + ") AS dup FROM (SELECT athlete_id, activity_id, \"timestamp\", heart_rate, cadence, "
    + ", ".join(f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES)
    + ", source_file FROM (SELECT *, min(landed_at) OVER (PARTITION BY athlete_id, activity_id) AS first_landing "
    "FROM run_records) f WHERE landed_at = first_landing) c) d WHERE dup = 1)"
)

PROFILES = f"""
valid_profiles AS (
  SELECT DISTINCT athlete_id, updated_at, source, lthr_bpm, target_race_date, target_pace_min_per_km, race_name, shoes
  FROM profile_updates
  WHERE NOT COALESCE(
      (source = 'user' AND len(list_filter(shoes, lambda s: s.name IS NULL OR trim(s.name) = '')) > 0), FALSE)
    AND NOT COALESCE(source = 'user' AND target_race_date IS NOT NULL AND {iso_date('target_race_date')} IS NULL, FALSE)
    AND NOT COALESCE(source = 'device' AND (lthr_bpm IS NULL OR lthr_bpm <= 0), FALSE)
),
device AS (
  SELECT athlete_id, CAST(trunc(lthr_bpm) AS BIGINT) AS lthr,
         row_number() OVER (PARTITION BY athlete_id ORDER BY updated_at DESC, lthr_bpm DESC) AS rk
  FROM valid_profiles WHERE source = 'device'
),
readings AS (
  SELECT a.athlete_id, a.lthr, COALESCE(b.lthr IS NOT NULL AND b.lthr <> a.lthr, FALSE) AS lthr_changed
  FROM device a LEFT JOIN device b ON a.athlete_id = b.athlete_id AND b.rk = 2 WHERE a.rk = 1
),
user_edit AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY updated_at DESC) AS rk
                 FROM valid_profiles WHERE source = 'user') WHERE rk = 1
),
profiles AS (
  SELECT ids.athlete_id, r.lthr, COALESCE(r.lthr_changed, FALSE) AS lthr_changed,
         {iso_date('u.target_race_date')} AS target_race_date, u.target_pace_min_per_km, u.race_name,
         COALESCE(list_transform(u.shoes, lambda s: {{'name': s.name,
             'start_date': COALESCE({iso_date('s.start_date')}, DATE '2000-01-01'),
             'max_km': COALESCE(s.max_km, 600)}}), []) AS shoes
  FROM (SELECT DISTINCT athlete_id FROM valid_profiles) ids
  LEFT JOIN readings r ON r.athlete_id = ids.athlete_id
  LEFT JOIN user_edit u ON u.athlete_id = ids.athlete_id
)"""

# Zone edges of an athlete from the lthr column of a joined profile row ``p``.
EDGES = ", ".join(
    f"CASE WHEN p.lthr > 0 THEN CAST(round_even(p.lthr * {share}, 0) AS BIGINT) ELSE {default} END AS e{k}"
    for k, share, default in ((1, "0.85", 125), (2, "0.90", 145), (3, "0.95", 160), (4, "1.00", 175))
)
ZONE = "(CASE WHEN heart_rate IS NULL THEN NULL WHEN heart_rate < e1 THEN 1 WHEN heart_rate < e2 THEN 2 WHEN heart_rate < e3 THEN 3 WHEN heart_rate < e4 THEN 4 ELSE 5 END)"


def zone_pct(n_all: str = "count(*)") -> str:
    return ", ".join(
        f"round(100.0::DOUBLE * count(*) FILTER (WHERE zone = {k}) / {n_all}, 1) AS pct_z{k}" for k in range(1, 6)
    )


def pace(speed: str, suffix: str, missing: str) -> str:
    secs = f"(1000.0::DOUBLE / {speed})"
    return (
        f"CASE WHEN {speed} IS NULL OR {speed} <= 0 THEN {missing} ELSE printf('%d:%02d{suffix}', "
        f"CAST(floor({secs} / 60) AS BIGINT), CAST(floor(fmod({secs}, 60)) AS BIGINT)) END"
    )


# Columns of each document table after its key and landed_at, in table order; differing
# rows landed at the same instant resolve to the greatest by these, NULL being smallest.
_TIE_COLUMNS = {
    "sleep_docs": ("dailySleepDTO",),
    "health_docs": ("date", "summary", "hrv", "body_battery", "training_status"),
    "hydration_docs": ("calendarDate", "valueInML", "goalInML", "sweatLossInML", "activityIntakeInML", "lastEntryTimestampLocal"),
    "hr_zone_docs": ("file_name", "date", "zones"),
    "strength_docs": (
        "file_name", "date", "name", "duration_sec", "moving_duration_sec", "calories", "avg_hr", "max_hr",
        "total_sets", "active_sets", "total_reps", "training_load", "body_battery_drain", "aerobic_te",
        "anaerobic_te", "training_effect_label", "hr_time_in_zone_1", "hr_time_in_zone_2", "hr_time_in_zone_3",
        "hr_time_in_zone_4", "hr_time_in_zone_5", "exercise_sets",
    ),
    "plan_docs": ("file_name", "createDate", "statusKey", "name", "endDate", "taskList"),
}


def current(table: str, keys: str = "athlete_id, file_name") -> str:
    """Newest landing per key; differing rows landed together resolve to the greatest row."""
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in _TIE_COLUMNS[table] if c not in keys)
    return (
        f"(SELECT * EXCLUDE (rk_) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
        f"ORDER BY landed_at DESC, {ties}) AS rk_ FROM {table}) WHERE rk_ = 1)"
    )


def newest_file(table: str) -> str:
    return (
        f"(SELECT * EXCLUDE (rk_) FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY "
        f"{file_date('file_name')} DESC, landed_at DESC) AS rk_ FROM {table}) WHERE rk_ = 1)"
    )


# ---------------------------------------------------------------- runs

ZONE_DISTRIBUTION = f"""
WITH {SAMPLES}, {PROFILES},
z AS (SELECT s.athlete_id, s.activity_id, {ZONE} AS zone
      FROM (SELECT s.*, {EDGES} FROM samples s LEFT JOIN profiles p ON p.athlete_id = s.athlete_id) s)
SELECT athlete_id, activity_id, {zone_pct()} FROM z GROUP BY athlete_id, activity_id
"""

RUN_SUMMARY = f"""
WITH {SAMPLES},
r AS (SELECT athlete_id, activity_id, min(ts) AS run_date, round_even(max(distance) / 1000.0, 3) AS total_distance_km,
             avg(heart_rate) AS avg_heart_rate, max(heart_rate) AS max_heart_rate, avg(cadence) AS avg_cadence_raw,
             avg(enhanced_speed) AS avg_speed_m_s
      FROM samples GROUP BY athlete_id, activity_id)
SELECT *, {pace('avg_speed_m_s', '', "'0:00'")} AS avg_pace FROM r
"""

RECENT_RUNS = f"""
WITH {SAMPLES}, {PROFILES},
r AS (SELECT athlete_id, activity_id, min(ts) AS run_date,
             (epoch_ms(max(ts)) - epoch_ms(min(ts))) / 60000.0 AS duration_minutes,
             max(distance) AS total_distance_meters, avg(power) AS avg_power_w, max(power) AS max_power_w,
             avg(heart_rate) AS avg_heart_rate, max(heart_rate) AS max_heart_rate,
             avg(enhanced_speed) AS avg_speed_m_s, avg(cadence * 2) AS avg_cadence_spm,
             avg(step_length) AS avg_step_length_mm, avg(vertical_oscillation) AS avg_vertical_oscillation_mm,
             avg(vertical_ratio) AS avg_vertical_ratio_pct, avg(stance_time) AS avg_stance_time_ms,
             avg(temperature) AS avg_temperature_c, avg(enhanced_altitude) AS avg_altitude_m
      FROM samples GROUP BY athlete_id, activity_id),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY run_date DESC, activity_id DESC) AS rk FROM r) WHERE rk <= 4),
z AS (SELECT s.athlete_id, s.activity_id, {ZONE} AS zone
      FROM (SELECT s.*, {EDGES} FROM samples s LEFT JOIN profiles p ON p.athlete_id = s.athlete_id) s),
zp AS (SELECT athlete_id, activity_id, {zone_pct()} FROM z GROUP BY athlete_id, activity_id)
SELECT c.athlete_id, c.activity_id, run_date, duration_minutes, total_distance_meters, avg_power_w, max_power_w,
       avg_heart_rate, max_heart_rate, pct_z1, pct_z2, pct_z3, pct_z4, pct_z5, avg_speed_m_s, avg_cadence_spm,
       avg_step_length_mm, avg_vertical_oscillation_mm, avg_vertical_ratio_pct, avg_stance_time_ms,
       avg_temperature_c, avg_altitude_m
FROM chosen c JOIN zp USING (athlete_id, activity_id)
"""

HR_PROFILE = f"""
WITH {SAMPLES}, {PROFILES},
m AS (SELECT athlete_id, max(heart_rate) AS max_hr_observed FROM samples GROUP BY athlete_id),
e AS (SELECT m.*, p.lthr, {EDGES} FROM m LEFT JOIN profiles p ON p.athlete_id = m.athlete_id)
SELECT athlete_id, max_hr_observed, CAST(round_even(max_hr_observed * 0.8, 0) AS BIGINT) AS aerobic_ceiling_bpm,
       CASE WHEN lthr > 0 THEN lthr END AS lthr,
       CASE WHEN lthr > 0 THEN printf('< %d bpm', e1) END AS z1_range,
       CASE WHEN lthr > 0 THEN printf('%d–%d bpm', e1, e2 - 1) END AS z2_range,
       CASE WHEN lthr > 0 THEN printf('%d–%d bpm', e2, e3 - 1) END AS z3_range,
       CASE WHEN lthr > 0 THEN printf('%d–%d bpm', e3, e4 - 1) END AS z4_range,
       CASE WHEN lthr > 0 THEN printf('>= %d bpm', e4) END AS z5_range
FROM e
"""

KM_SINCE = f"""
WITH {SAMPLES}, {PROFILES},
per_run AS (SELECT athlete_id, activity_id, max(distance) AS m FROM samples
            WHERE CAST(ts AS DATE) BETWEEN DATE '2025-10-01' AND {AS_OF} GROUP BY athlete_id, activity_id),
per_athlete AS (SELECT athlete_id, sum(m) AS m FROM per_run GROUP BY athlete_id),
ids AS (SELECT athlete_id FROM samples UNION SELECT athlete_id FROM profiles)
SELECT ids.athlete_id, COALESCE(round_even(m / 1000.0, 1), 0.0) AS total_km
FROM ids LEFT JOIN per_athlete pa ON pa.athlete_id = ids.athlete_id
"""

TIME_OF_DAY_PERFORMANCE = f"""
WITH {SAMPLES},
r AS (SELECT athlete_id, activity_id, min(ts) AS st, avg(enhanced_speed) FILTER (WHERE enhanced_speed > 0.5) AS sp,
             avg(heart_rate) AS hr FROM samples GROUP BY athlete_id, activity_id),
h AS (SELECT athlete_id, CAST(hour(st) AS INTEGER) AS start_hour, count(*) AS runs, avg(sp) AS avg_speed_m_s, avg(hr) AS avg_hr
      FROM r GROUP BY athlete_id, hour(st))
SELECT athlete_id, start_hour, runs, avg_speed_m_s, 1000.0 / avg_speed_m_s AS avg_pace_sec_km, avg_hr FROM h
"""

_MOVING_RUNS = f"""
moving AS (SELECT * FROM samples WHERE cadence > 0 AND enhanced_speed > 0.5),
starts AS (SELECT athlete_id, activity_id, min(ts) AS st FROM moving GROUP BY athlete_id, activity_id),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY st DESC, activity_id DESC) AS rk FROM starts) {{newest}}),
m AS (SELECT mv.*, row_number() OVER (PARTITION BY mv.athlete_id, mv.activity_id ORDER BY ts) AS rn,
             count(*) OVER (PARTITION BY mv.athlete_id, mv.activity_id) AS n
      FROM moving mv JOIN chosen c ON c.athlete_id = mv.athlete_id AND c.activity_id = mv.activity_id),
mz AS (SELECT m.*, {ZONE} AS zone FROM (SELECT m.*, {EDGES} FROM m LEFT JOIN profiles p ON p.athlete_id = m.athlete_id) m),
bio AS (
  SELECT athlete_id, activity_id, min(ts) AS run_date, (epoch_ms(max(ts)) - epoch_ms(min(ts))) / 60000.0 AS duration_min,
    max(distance) AS total_distance_m, round(avg(enhanced_speed), 3) AS avg_speed_m_s,
    round(avg(cadence * 2), 1) AS avg_cadence_spm, round(stddev_samp(cadence * 2), 1) AS std_cadence_spm,
    round(min(cadence * 2), 0)::DOUBLE AS min_cadence_spm, round(max(cadence * 2), 0)::DOUBLE AS max_cadence_spm,
    round(avg(vertical_oscillation), 1) AS avg_vo_mm, round(stddev_samp(vertical_oscillation), 1) AS std_vo_mm,
    round(avg(vertical_ratio), 2) AS avg_vr_pct, round(avg(stance_time), 0) AS avg_gct_ms,
    round(stddev_samp(stance_time), 0) AS std_gct_ms, round(min(stance_time), 0) AS min_gct_ms,
    round(max(stance_time), 0) AS max_gct_ms, round(avg(step_length), 0) AS avg_step_length_mm,
    round(stddev_samp(step_length), 0) AS std_step_length_mm, round(avg(power), 1) AS avg_power_w,
    round(max(power), 0) AS max_power_w, round(stddev_samp(power), 1) AS std_power_w,
    round(avg(heart_rate), 1) AS avg_hr, max(heart_rate) AS max_hr, {zone_pct()},
    round(avg(enhanced_speed) FILTER (WHERE rn <= n / 3.0), 3) AS speed_first_third_m_s,
    round(avg(enhanced_speed) FILTER (WHERE rn > 2.0 * n / 3.0), 3) AS speed_last_third_m_s,
    round(avg(heart_rate) FILTER (WHERE rn <= n / 3.0), 1) AS hr_first_third,
    round(avg(heart_rate) FILTER (WHERE rn > 2.0 * n / 3.0), 1) AS hr_last_third,
    round(avg(cadence * 2) FILTER (WHERE rn <= n / 3.0), 1) AS cadence_first_third_spm,
    round(avg(cadence * 2) FILTER (WHERE rn > 2.0 * n / 3.0), 1) AS cadence_last_third_spm,
    round(avg(stance_time) FILTER (WHERE rn <= n / 3.0), 0) AS gct_first_third_ms,
    round(avg(stance_time) FILTER (WHERE rn > 2.0 * n / 3.0), 0) AS gct_last_third_ms,
    round(max(enhanced_altitude) - min(enhanced_altitude), 1) AS elevation_range_m
  FROM mz GROUP BY athlete_id, activity_id)"""

RUN_BIOMECHANICS = f"""
WITH {SAMPLES}, {PROFILES}, {_MOVING_RUNS.format(newest='WHERE rk <= 3')}
SELECT * FROM bio
"""

HR_ZONES_FLAT = f"""
hz AS {current('hr_zone_docs', 'athlete_id, activity_id')},
entries AS (SELECT athlete_id, activity_id, date, z.zoneNumber AS zn, z.secsInZone AS secs, z.zoneLowBoundary AS low, i
            FROM (SELECT athlete_id, activity_id, date, unnest(zones) AS z, unnest(range(1, len(zones) + 1)) AS i FROM hz)
            WHERE z.zoneNumber IS NOT NULL),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id, activity_id, zn ORDER BY i DESC) AS last_ FROM entries) WHERE last_ = 1),
hz_flat AS (
  SELECT athlete_id, activity_id, {iso_date('any_value(date)')} AS date,
    {", ".join(f"round_even(100.0::DOUBLE * COALESCE(max(secs) FILTER (WHERE zn = {k}), 0) / sum(COALESCE(secs, 0)), 1) AS pct_z{k}" for k in range(1, 6))},
    {", ".join(f"max(low) FILTER (WHERE zn = {k}) AS z{k}_low_bpm" for k in range(1, 6))},
    sum(COALESCE(secs, 0)) AS total_seconds_in_zones
  FROM kept GROUP BY athlete_id, activity_id HAVING sum(COALESCE(secs, 0)) <> 0)"""

FLATTEN_HR_ZONES = f"""
WITH {HR_ZONES_FLAT}
SELECT * FROM hz_flat
"""


def _drift(first: str, last: str, places: int) -> str:
    return (
        f"CASE WHEN {first} IS NULL OR {last} IS NULL OR {first} = 0 OR {last} = 0 THEN NULL "
        f"ELSE round_even({last} - {first}, {places}) END"
    )


_FORM = f"""
form AS (
  SELECT b.athlete_id, b.activity_id, CAST(b.run_date AS DATE) AS run_date,
    round_even(COALESCE(total_distance_m, 0) / 1000.0, 2) AS distance_km, round_even(duration_min, 1) AS duration_min,
    {pace('avg_speed_m_s', ' min/km', "'N/A'")} AS avg_pace, avg_cadence_spm, avg_vo_mm, avg_vr_pct, avg_gct_ms,
    std_gct_ms, avg_step_length_mm, avg_power_w, avg_hr,
    {", ".join(f"CASE WHEN d.activity_id IS NOT NULL THEN d.pct_z{k} ELSE b.pct_z{k} END AS pct_z{k}" for k in range(1, 6))},
    CASE WHEN d.activity_id IS NOT NULL THEN 'device' ELSE 'computed' END AS zone_source,
    {_drift('cadence_first_third_spm', 'cadence_last_third_spm', 1)} AS cadence_drift_spm,
    {_drift('hr_first_third', 'hr_last_third', 1)} AS hr_drift_bpm,
    {_drift('gct_first_third_ms', 'gct_last_third_ms', 0)} AS gct_drift_ms,
    {pace('speed_first_third_m_s', ' min/km', "'N/A'")} AS pace_first_third,
    {pace('speed_last_third_m_s', ' min/km', "'N/A'")} AS pace_last_third
  FROM bio b LEFT JOIN hz_flat d ON d.athlete_id = b.athlete_id AND d.activity_id = b.activity_id)"""

RUN_FORM_SNAPSHOT = f"""
WITH {SAMPLES}, {PROFILES}, {_MOVING_RUNS.format(newest='WHERE rk <= 3')}, {HR_ZONES_FLAT}, {_FORM}
SELECT * FROM form
"""


def _band(col: str, cuts: tuple, labels: tuple) -> str:
    parts = [f"WHEN {col} IS NULL THEN NULL"]
    parts += [f"WHEN {col} < {c} THEN '{lab}'" for c, lab in zip(cuts[:-1], labels)]
    parts.append(f"WHEN {col} <= {cuts[-1]} THEN '{labels[-2]}'")
    return "CASE " + " ".join(parts) + f" ELSE '{labels[-1]}' END"


GRADE_BIOMECHANICS = f"""
WITH {SAMPLES}, {PROFILES}, {_MOVING_RUNS.format(newest='')}, {HR_ZONES_FLAT}, {_FORM}
SELECT athlete_id, activity_id,
  {_band('avg_cadence_spm', (160, 166, 170, 180), ('overstriding', 'below optimal', 'acceptable', 'optimal', 'tempo'))} AS cadence_band,
  {_band('avg_vo_mm', (60, 70, 80, 90), ('elite', 'excellent', 'good', 'excessive', 'significant loss'))} AS vo_band,
  {_band('avg_vr_pct', (7, 8, 9, 10), ('excellent', 'good', 'moderate', 'inefficient', 'wasteful'))} AS vr_band,
  {_band('avg_gct_ms', (230, 260, 280), ('elite', 'good', 'acceptable', 'heavy'))} AS gct_band,
  {_band('std_gct_ms', (20,), ('consistent', 'inconsistent'))} AS gct_consistency,
  {_band('hr_drift_bpm', (5, 10, 15), ('excellent', 'normal', 'moderate', 'significant'))} AS hr_drift_band,
  {_band('gct_drift_ms', (5, 15), ('stable', 'moderate', 'fatigued'))} AS gct_drift_band,
  CASE WHEN cadence_drift_spm IS NULL THEN NULL WHEN cadence_drift_spm < 0 THEN 'fatigued' ELSE 'stable' END AS cadence_drift_band
FROM form
"""

# ---------------------------------------------------------------- intensity

WEEKLY_INTENSITY_SAMPLES_CTE = f"""
hr AS (SELECT s.*, CAST(ts AS DATE) AS d FROM samples s WHERE heart_rate IS NOT NULL AND CAST(ts AS DATE) <= {AS_OF}),
rw AS (SELECT athlete_id, activity_id, (epoch_ms(max(ts)) - epoch_ms(min(ts))) / 60000.0 / count(*) AS w FROM hr GROUP BY athlete_id, activity_id),
zs AS (SELECT h.athlete_id, CAST(date_trunc('week', h.d) AS DATE) AS wk, {ZONE} AS zone, rw.w
       FROM (SELECT h.*, {EDGES} FROM hr h LEFT JOIN profiles p ON p.athlete_id = h.athlete_id) h
       JOIN rw ON rw.athlete_id = h.athlete_id AND rw.activity_id = h.activity_id),
wks AS (SELECT athlete_id, wk, {", ".join(f"COALESCE(sum(w) FILTER (WHERE zone = {k}), 0) AS z{k}" for k in range(1, 6))}
        FROM zs GROUP BY athlete_id, wk),
wis AS (SELECT athlete_id, wk AS week_start, z1 AS z1_min, z2 AS z2_min, z3 AS z3_min, z4 AS z4_min, z5 AS z5_min,
               z1 + z2 + z3 + z4 + z5 AS total_min, 'samples' AS source
        FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY wk DESC) AS rk FROM wks) WHERE rk <= 2)"""

WEEKLY_INTENSITY_DEVICE_CTE = f"""
druns AS (SELECT athlete_id, activity_id, CAST(min(ts) AS DATE) AS sd, (epoch_ms(max(ts)) - epoch_ms(min(ts))) / 60000.0 AS dur
          FROM samples GROUP BY athlete_id, activity_id),
dm AS (SELECT r.athlete_id, CAST(date_trunc('week', r.sd) AS DATE) AS wk, r.dur, d.pct_z1, d.pct_z2, d.pct_z3, d.pct_z4, d.pct_z5
       FROM druns r JOIN hz_flat d ON d.athlete_id = r.athlete_id AND d.activity_id = r.activity_id WHERE r.sd <= {AS_OF}),
dw AS (SELECT athlete_id, wk, {", ".join(f"sum(dur * pct_z{k} / 100.0) AS a{k}" for k in range(1, 6))} FROM dm GROUP BY athlete_id, wk),
wid AS (SELECT athlete_id, wk AS week_start, {", ".join(f"round(COALESCE(a{k}, 0), 1) AS z{k}_min" for k in range(1, 6))},
               round(a1 + a2 + a3 + a4 + a5, 1) AS total_min, 'device' AS source
        FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY wk DESC) AS rk FROM dw) WHERE rk <= 2)"""

WEEKLY_INTENSITY_SAMPLES = f"""
WITH {SAMPLES}, {PROFILES}, {WEEKLY_INTENSITY_SAMPLES_CTE}
SELECT * FROM wis
"""

WEEKLY_INTENSITY_DEVICE = f"""
WITH {SAMPLES}, {HR_ZONES_FLAT}, {WEEKLY_INTENSITY_DEVICE_CTE}
SELECT * FROM wid
"""

_WEEKLY = f"""
{WEEKLY_INTENSITY_SAMPLES_CTE}, {HR_ZONES_FLAT}, {WEEKLY_INTENSITY_DEVICE_CTE},
weekly AS (SELECT * FROM wid UNION ALL
           SELECT * FROM wis WHERE athlete_id NOT IN (SELECT athlete_id FROM hz_flat))"""

WEEKLY_INTENSITY = f"""
WITH {SAMPLES}, {PROFILES}, {_WEEKLY}
SELECT * FROM weekly
"""

INTENSITY_BALANCE = f"""
WITH {SAMPLES}, {PROFILES}, {_WEEKLY},
b AS (SELECT athlete_id, week_start,
             CASE WHEN total_min <> 0 THEN (z1_min + z2_min) / total_min * 100 END AS easy_pct, z3_min AS tempo_min,
             CASE WHEN total_min <> 0 THEN (z4_min + z5_min) / total_min * 100 END AS hard_pct, total_min, source
      FROM weekly)
SELECT athlete_id, week_start, easy_pct, tempo_min, hard_pct, total_min,
       CASE WHEN easy_pct IS NULL THEN NULL WHEN easy_pct >= 75 THEN 'green' WHEN easy_pct >= 60 THEN 'orange' ELSE 'red' END AS status,
       source
FROM b
"""

_EFFICIENCY = f"""
er AS (SELECT athlete_id, activity_id, min(ts) AS st, avg(enhanced_speed) AS sp, avg(heart_rate) AS hr, max(distance) AS dist
       FROM samples WHERE enhanced_speed > 0.5 AND heart_rate IS NOT NULL AND CAST(ts AS DATE) <= {AS_OF}
       GROUP BY athlete_id, activity_id),
easy AS (SELECT er.* FROM (SELECT er.*, {EDGES} FROM er LEFT JOIN profiles p ON p.athlete_id = er.athlete_id) er WHERE hr < e2),
ew AS (SELECT athlete_id, CAST(date_trunc('week', CAST(st AS DATE)) AS DATE) AS week_start, 1000.0 / avg(sp) AS avg_pace_sec_km,
              avg(hr) AS avg_hr, count(*) AS run_count, sum(dist) / 1000.0 AS total_km
       FROM easy GROUP BY athlete_id, CAST(date_trunc('week', CAST(st AS DATE)) AS DATE)),
trend AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY week_start DESC) AS rk FROM ew) WHERE rk <= 16)"""

EFFICIENCY_TREND = f"""
WITH {SAMPLES}, {PROFILES}, {_EFFICIENCY}
SELECT * FROM trend
"""

EFFICIENCY_SHIFT = f"""
WITH {SAMPLES}, {PROFILES}, {_EFFICIENCY},
t AS (SELECT athlete_id, round_even(avg_pace_sec_km, 1) AS pace, round_even(avg_hr, 1) AS hr,
             row_number() OVER (PARTITION BY athlete_id ORDER BY week_start) AS o,
             row_number() OVER (PARTITION BY athlete_id ORDER BY week_start DESC) AS nw,
             count(*) OVER (PARTITION BY athlete_id) AS n FROM trend),
k AS (SELECT *, least(4, n // 2) AS k FROM t WHERE n >= 4),
s AS (SELECT athlete_id, any_value(k) AS weeks_compared,
             avg(pace) FILTER (WHERE nw <= k) - avg(pace) FILTER (WHERE o <= k) AS pace_delta_sec_km,
             avg(hr) FILTER (WHERE nw <= k) - avg(hr) FILTER (WHERE o <= k) AS hr_delta_bpm
      FROM k GROUP BY athlete_id)
SELECT athlete_id, CAST(weeks_compared AS BIGINT) AS weeks_compared, pace_delta_sec_km,
       CAST(abs(trunc(pace_delta_sec_km)) AS BIGINT) AS pace_change_sec,
       CASE WHEN pace_delta_sec_km < 0 THEN 'faster' ELSE 'slower' END AS pace_direction, hr_delta_bpm,
       CASE WHEN hr_delta_bpm < 0 THEN 'lower' ELSE 'higher' END AS hr_direction
FROM s
"""

# ---------------------------------------------------------------- load


def _load_inputs(days_clause: str) -> str:
    return f"""
li AS (SELECT athlete_id, activity_id, CAST(min(ts) AS DATE) AS run_date,
              (epoch_ms(max(ts)) - epoch_ms(min(ts))) / 1000.0 AS duration_sec, avg(heart_rate) AS avg_hr,
              avg(power) AS avg_power_w, quantile_cont(power, 0.95) AS ftp_proxy_w
       FROM samples WHERE heart_rate IS NOT NULL AND CAST(ts AS DATE) <= {AS_OF} {days_clause}
       GROUP BY athlete_id, activity_id),
load_inputs AS (SELECT *, round(duration_sec * avg_hr * avg_hr, 0) AS hr_tss_numerator FROM li)"""


_TSS = """
tss AS (SELECT athlete_id, activity_id, run_date,
          round_even(CASE WHEN duration_sec IS NULL OR duration_sec <= 0 THEN 0.0
               WHEN avg_power_w > 0 AND ftp_proxy_w > 0 THEN duration_sec * avg_power_w * (avg_power_w / ftp_proxy_w) / (ftp_proxy_w * 3600.0) * 100.0
               ELSE COALESCE(hr_tss_numerator, 0) / (CAST(lthr AS DOUBLE) * lthr * 3600.0) * 100.0 END, 1) AS tss,
          CASE WHEN duration_sec IS NULL OR duration_sec <= 0 THEN 'zero'
               WHEN avg_power_w > 0 AND ftp_proxy_w > 0 THEN 'power' ELSE 'hr' END AS method
        FROM load_inputs JOIN profiles USING (athlete_id) WHERE lthr > 0)"""

_DAILY = f"""
per_day AS (SELECT athlete_id, run_date AS date, sum(tss) AS tss FROM tss GROUP BY athlete_id, run_date),
spine AS (SELECT athlete_id, CAST(unnest(generate_series(min(date), {AS_OF}, INTERVAL 1 DAY)) AS DATE) AS date
          FROM per_day GROUP BY athlete_id),
daily AS (SELECT s.athlete_id, s.date, COALESCE(p.tss, 0.0) AS tss FROM spine s
          LEFT JOIN per_day p ON p.athlete_id = s.athlete_id AND p.date = s.date)"""

_CURVE = """
c AS (SELECT athlete_id, date, tss,
        list_reduce(list(tss) OVER (PARTITION BY athlete_id ORDER BY date ROWS BETWEEN 127 PRECEDING AND CURRENT ROW),
                    lambda a, x: a * 0.75 + x * 0.25) AS atl_raw,
        avg(tss) OVER (PARTITION BY athlete_id ORDER BY date ROWS BETWEEN 41 PRECEDING AND CURRENT ROW) AS ctl_raw
      FROM daily),
curve AS (SELECT athlete_id, date, tss, round_even(atl_raw, 1) AS atl, round_even(ctl_raw, 1) AS ctl,
                 round_even(round_even(ctl_raw, 1) - round_even(atl_raw, 1), 1) AS tsb FROM c)"""

_WINDOW_42 = f"AND CAST(ts AS DATE) >= {AS_OF} - INTERVAL 42 DAY"

RUN_LOAD_INPUTS = f"""
WITH {SAMPLES}, {_load_inputs(_WINDOW_42)}
SELECT * FROM load_inputs
"""

RUN_TSS = f"""
WITH {SAMPLES}, {PROFILES}, {_load_inputs(_WINDOW_42)}, {_TSS}
SELECT * FROM tss
"""

DAILY_LOAD = f"""
WITH {SAMPLES}, {PROFILES}, {_load_inputs(_WINDOW_42)}, {_TSS}, {_DAILY}
SELECT * FROM daily
"""

LOAD_CURVE = f"""
WITH {SAMPLES}, {PROFILES}, {_load_inputs(_WINDOW_42)}, {_TSS}, {_DAILY}, {_CURVE}
SELECT * FROM curve
"""

LOAD_CURVE_FULL_HISTORY = f"""
WITH {SAMPLES}, {PROFILES}, {_load_inputs('')}, {_TSS}, {_DAILY}, {_CURVE}
SELECT * FROM curve
"""

LOAD_STATUS = f"""
WITH {SAMPLES}, {PROFILES}, {_load_inputs(_WINDOW_42)}, {_TSS}, {_DAILY}, {_CURVE},
t AS (SELECT *, CASE WHEN ctl <> 0 THEN round_even(atl / ctl, 2) END AS acr_ratio FROM curve WHERE date = {AS_OF})
SELECT athlete_id, ctl AS ctl_fitness, atl AS atl_fatigue, tsb AS tsb_form,
  CASE WHEN tsb > 10 THEN 'Fresh / Race-ready' WHEN tsb > 0 THEN 'Neutral / Maintaining' WHEN tsb > -10 THEN 'Productive Overreach'
       WHEN tsb > -25 THEN 'High Fatigue' ELSE 'Overtraining Risk' END AS form_label,
  CASE WHEN tsb > 0 THEN 'low' WHEN tsb > -10 THEN 'moderate' WHEN tsb > -25 THEN 'high' ELSE 'critical' END AS injury_risk,
  acr_ratio,
  CASE WHEN acr_ratio IS NULL THEN 'unknown' WHEN acr_ratio > 1.5 THEN 'red — injury risk elevated'
       WHEN acr_ratio > 1.3 THEN 'amber — monitor closely' ELSE 'green — safe range' END AS acr_status,
  round_even(tss, 1) AS tss_today
FROM t
"""

# ---------------------------------------------------------------- documents

FLATTEN_SLEEP = f"""
SELECT athlete_id, file_name, {iso_date('dailySleepDTO.calendarDate')} AS date,
  dailySleepDTO.sleepTimeSeconds AS sleep_time_seconds, dailySleepDTO.deepSleepSeconds AS deep_sleep_seconds,
  dailySleepDTO.lightSleepSeconds AS light_sleep_seconds, dailySleepDTO.remSleepSeconds AS rem_sleep_seconds,
  dailySleepDTO.awakeSleepSeconds AS awake_sleep_seconds, dailySleepDTO.sleepScores.overall.value AS sleep_score,
  dailySleepDTO.sleepScores.overall.qualifierKey AS sleep_score_qualifier, dailySleepDTO.avgHeartRate AS avg_heart_rate,
  dailySleepDTO.averageRespirationValue AS avg_respiration, dailySleepDTO.averageSpO2Value AS avg_spo2,
  dailySleepDTO.avgSleepStress AS avg_stress, dailySleepDTO.sleepScoreFeedback AS sleep_score_feedback
FROM {current('sleep_docs')}
"""

FLATTEN_HEALTH = f"""
SELECT athlete_id, file_name, {iso_date('date')} AS date, summary.restingHeartRate AS resting_heart_rate,
  summary.averageStressLevel AS avg_stress_level, summary.totalSteps AS steps, summary.activeKilocalories AS active_calories,
  summary.totalDistanceMeters AS total_distance_meters, hrv.hrvSummary.weeklyAvg AS hrv_weekly_avg,
  hrv.hrvSummary.lastNightAvg AS hrv_last_night_avg, hrv.hrvSummary.status AS hrv_status,
  body_battery[1].bodyBatteryValuesArray[-1][2] AS body_battery_end,
  training_status.trainingStatusPhrase AS training_status_phrase,
  training_status.mostRecentVO2Max.generic.vo2MaxPreciseValue AS vo2_max
FROM {current('health_docs')}
"""

FLATTEN_HYDRATION = f"""
SELECT athlete_id, file_name, {iso_date('calendarDate')} AS date, valueInML AS intake_ml, goalInML AS goal_ml,
  sweatLossInML AS sweat_loss_ml, activityIntakeInML AS activity_intake_ml, lastEntryTimestampLocal AS last_entry_local
FROM {current('hydration_docs')} WHERE calendarDate IS NOT NULL AND calendarDate <> ''
"""

_WEIGHT_FLAT = f"""
wsnap AS {newest_file('weight_docs')},
went AS (SELECT athlete_id, file_name, unnest(dailyWeightSummaries) AS e FROM wsnap),
weight_flat AS (
  SELECT athlete_id, file_name AS snapshot_file, {iso_date('e.summaryDate')} AS date,
    CASE WHEN e.latestWeight.weight IS NULL OR e.latestWeight.weight = 0 THEN NULL ELSE round_even(e.latestWeight.weight / 1000.0, 2) END AS weight_kg,
    e.latestWeight.bmi AS bmi, e.latestWeight.bodyFat AS body_fat_pct,
    CASE WHEN e.latestWeight.muscleMass IS NULL OR e.latestWeight.muscleMass = 0 THEN NULL ELSE round_even(e.latestWeight.muscleMass / 1000.0, 2) END AS muscle_mass_kg,
    e.latestWeight.sourceType AS source_type
  FROM went)"""

FLATTEN_WEIGHT = f"""
WITH {_WEIGHT_FLAT}
SELECT * FROM weight_flat
"""

_STRENGTH_SESSIONS = f"""
sd AS {current('strength_docs', 'athlete_id, activity_id')},
sessions AS (
  SELECT athlete_id, activity_id, {iso_date('date')} AS date, name,
    round_even(COALESCE(duration_sec, 0) / 60.0, 1) AS duration_min, round_even(COALESCE(moving_duration_sec, 0) / 60.0, 1) AS active_min,
    calories, avg_hr, max_hr, total_sets, active_sets, total_reps, training_load, body_battery_drain, aerobic_te, anaerobic_te,
    training_effect_label,
    {", ".join(f"CASE WHEN t_ <> 0 THEN round_even(100.0 * COALESCE(hr_time_in_zone_{k}, 0) / t_, 1) END AS pct_z{k}" for k in range(1, 6))}
  FROM (SELECT *, {" + ".join(f"COALESCE(hr_time_in_zone_{k}, 0)" for k in range(1, 6))} AS t_ FROM sd))"""

_STRENGTH_SETS = """
sx AS (SELECT athlete_id, activity_id, date, unnest(exercise_sets) AS st, unnest(range(1, len(exercise_sets) + 1)) AS p FROM sd),
sp AS (SELECT DISTINCT athlete_id, activity_id, date, p, st.startTime AS start_time, st.repetitionCount AS reps, st.weight AS weight,
              st.duration AS duration, e.category AS c, e.name AS nm
       FROM (SELECT *, unnest(st.exercises) AS e FROM sx WHERE st.setType = 'ACTIVE')),
sets AS (SELECT athlete_id, activity_id, CAST(p AS INTEGER) AS set_position, c AS exercise_category, nm AS exercise_name,
                """ + iso_date("date") + r""" AS date,
                CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(start_time AS TIMESTAMP) END AS set_start_time,
                reps, weight AS weight_kg, duration AS duration_sec FROM sp)"""

FLATTEN_STRENGTH_SESSIONS = f"""
WITH {_STRENGTH_SESSIONS}
SELECT * FROM sessions
"""

FLATTEN_STRENGTH_SETS = f"""
WITH sd AS {current('strength_docs', 'athlete_id, activity_id')}, {_STRENGTH_SETS}
SELECT * FROM sets
"""

STRENGTH_SUMMARY = f"""
WITH {_STRENGTH_SESSIONS}, {_STRENGTH_SETS},
ex AS (SELECT athlete_id, activity_id, exercise_category AS category, exercise_name AS name, count(*) AS sets,
              CAST(sum(reps) AS BIGINT) AS r, max(weight_kg) AS max_weight_kg
       FROM sets WHERE date BETWEEN {AS_OF} - INTERVAL 14 DAY AND {AS_OF} AND exercise_category IS NOT NULL
       GROUP BY athlete_id, activity_id, exercise_category, exercise_name),
lists AS (SELECT athlete_id, activity_id,
                 list({{'category': category, 'name': name, 'sets': sets, 'total_reps': CASE WHEN r <> 0 THEN r END,
                       'max_weight_kg': max_weight_kg}} ORDER BY sets DESC, category, name) AS exercises
          FROM ex GROUP BY athlete_id, activity_id)
SELECT s.athlete_id, s.activity_id, s.date, name, duration_min, active_min, calories, avg_hr, max_hr, total_sets, total_reps,
       training_load, body_battery_drain, aerobic_te, training_effect_label, COALESCE(l.exercises, []) AS exercises
FROM sessions s LEFT JOIN lists l ON l.athlete_id = s.athlete_id AND l.activity_id = s.activity_id
WHERE s.date BETWEEN {AS_OF} - INTERVAL 14 DAY AND {AS_OF}
"""

LATEST_SNAPSHOT = f"""
WITH l AS (SELECT athlete_id, 'weight' AS kind, file_name, landed_at FROM weight_docs
           UNION ALL SELECT athlete_id, 'plan', file_name, landed_at FROM plan_docs
           UNION ALL SELECT athlete_id, 'predictions', file_name, landed_at FROM race_prediction_docs)
SELECT athlete_id, kind, file_name, file_date, landed_at FROM (
  SELECT *, {file_date('file_name')} AS file_date,
         row_number() OVER (PARTITION BY athlete_id, kind ORDER BY {file_date('file_name')} DESC, landed_at DESC) AS rk FROM l)
WHERE rk = 1
"""

ACTIVE_PLAN = f"""
WITH cur AS {current('plan_docs', 'athlete_id, trainingPlanId')},
cand AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY createDate DESC, trainingPlanId DESC) AS rk2
         FROM cur WHERE statusKey = 'Scheduled')
SELECT athlete_id, trainingPlanId AS training_plan_id, name AS plan_name, createDate AS create_date,
       {iso_date('substr(endDate, 1, 10)')} AS end_date
FROM cand WHERE rk2 = 1
"""

_PLANNED = f"""
plan AS {newest_file('plan_docs')},
tasks AS (SELECT athlete_id, name AS plan_name, endDate, unnest(taskList) AS t, unnest(range(1, len(taskList) + 1)) AS pos FROM plan),
dated AS (SELECT *, COALESCE({iso_date("nullif(t.calendarDate, '')")}, {iso_date("substr(nullif(t.taskWorkout.scheduledDate, ''), 1, 10)")}) AS date FROM tasks),
workouts AS (
  SELECT athlete_id, CAST(pos AS INTEGER) AS task_position, date, t.taskWorkout.workoutName AS name,
    t.taskWorkout.workoutDescription AS description,
    CAST(round_even(COALESCE(t.taskWorkout.estimatedDurationInSecs, 0) / 60.0, 0) AS BIGINT) AS duration_min,
    t.taskWorkout.trainingEffectLabel AS type, t.taskWorkout.sportType.sportTypeKey AS sport,
    t.taskWorkout.adaptiveCoachingWorkoutStatus AS status, t.taskWorkout.priorityType AS priority, plan_name,
    {iso_date('substr(endDate, 1, 10)')} AS plan_end_date,
    date BETWEEN {AS_OF} AND {AS_OF} + INTERVAL 1 DAY AS is_today_or_tomorrow
  FROM dated WHERE date IS NOT NULL AND NOT COALESCE(t.taskWorkout.restDay, FALSE))"""

PLANNED_WORKOUTS = f"""
WITH {_PLANNED}
SELECT * FROM workouts
"""


def _clock(sec: str) -> str:
    return (
        f"CASE WHEN {sec} IS NULL OR {sec} = 0 THEN NULL WHEN {sec} >= 3600 THEN "
        f"printf('%d:%02d:%02d', {sec} // 3600, ({sec} % 3600) // 60, {sec} % 60) "
        f"ELSE printf('%d:%02d', {sec} // 60, {sec} % 60) END"
    )


_PREDICTIONS = f"""
psnap AS {newest_file('race_prediction_docs')},
preds AS (
  SELECT athlete_id, r.race, r.seconds, {_clock('r.seconds')} AS formatted, {iso_date('calendarDate')} AS as_of_date
  FROM (SELECT athlete_id, calendarDate, unnest([{{'race': '5k', 'seconds': time5K}}, {{'race': '10k', 'seconds': time10K}},
               {{'race': 'half_marathon', 'seconds': timeHalfMarathon}}, {{'race': 'marathon', 'seconds': timeMarathon}}]) AS r
        FROM psnap))"""

RACE_PREDICTIONS = f"""
WITH {_PREDICTIONS}
SELECT * FROM preds
"""

# ---------------------------------------------------------------- recovery


def _one_per_day(flat: str) -> str:
    return (
        f"(SELECT * EXCLUDE (rkd) FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id, date ORDER BY file_name DESC) AS rkd "
        f"FROM ({flat}) WHERE date IS NOT NULL) WHERE rkd = 1)"
    )


_DAILY_DOCS = f"""
dh AS {_one_per_day(FLATTEN_HEALTH)},
ds AS {_one_per_day(FLATTEN_SLEEP)}"""


def _trend(days: int) -> str:
    return f"""
trend AS (
  SELECT h.athlete_id, h.date, h.resting_heart_rate, h.hrv_last_night_avg, h.hrv_status, h.body_battery_end,
         h.avg_stress_level, h.vo2_max, s.sleep_score, s.sleep_score_qualifier,
         round(s.sleep_time_seconds / 3600.0, 2) AS sleep_hours
  FROM dh h LEFT JOIN ds s ON s.athlete_id = h.athlete_id AND s.date = h.date
  WHERE h.date BETWEEN {AS_OF} - INTERVAL {days} DAY AND {AS_OF})"""


HEALTH_TREND = f"""
WITH {_DAILY_DOCS}, {_trend(30)}
SELECT * FROM trend
"""

_SORENESS = """
soreness AS (SELECT athlete_id, date, soreness, written_at FROM (
  SELECT athlete_id, entry_date AS date, soreness, written_at,
         row_number() OVER (PARTITION BY athlete_id, entry_date ORDER BY written_at DESC, soreness DESC) AS rk
  FROM soreness_entries WHERE soreness BETWEEN 1 AND 10) WHERE rk = 1)"""

UPSERT_DAILY_INPUTS = f"""
WITH {_SORENESS}
SELECT * FROM soreness
"""

DAILY_READINESS = f"""
WITH {_DAILY_DOCS}, {_SORENESS}
SELECT s.athlete_id, {READINESS_DATE} AS readiness_date,
  CASE WHEN s.sleep_time_seconds IS NULL OR s.sleep_time_seconds = 0 THEN NULL ELSE round_even(s.sleep_time_seconds / 3600.0, 2) END AS sleep_time_hours,
  s.sleep_score, s.sleep_score_qualifier, h.hrv_last_night_avg, h.hrv_status, h.body_battery_end, h.vo2_max,
  so.soreness AS soreness_level
FROM ds s LEFT JOIN dh h ON h.athlete_id = s.athlete_id AND h.date = s.date
LEFT JOIN soreness so ON so.athlete_id = s.athlete_id AND so.date = s.date
WHERE s.date = {READINESS_DATE}
"""

_SNAPSHOT = f"""
snap_rows AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY date DESC) AS rk,
  {", ".join(f"avg({c}) OVER (PARTITION BY athlete_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS b_{c}"
             for c in ("hrv_last_night_avg", "resting_heart_rate", "body_battery_end", "sleep_score"))}
  FROM trend),
readiness AS (
  SELECT athlete_id, date AS data_date, CASE WHEN date = {AS_OF} THEN 'current' ELSE 'latest_available' END AS data_freshness,
    round_even(hrv_last_night_avg, 1)::DOUBLE AS hrv_ms, round_even(b_hrv_last_night_avg, 1) AS hrv_7d_avg_ms,
    round_even(round_even(hrv_last_night_avg, 1) - round_even(b_hrv_last_night_avg, 1), 1)::DOUBLE AS hrv_delta_ms, hrv_status,
    round_even(resting_heart_rate, 1)::DOUBLE AS rhr_bpm, round_even(b_resting_heart_rate, 1) AS rhr_7d_avg_bpm,
    round_even(round_even(resting_heart_rate, 1) - round_even(b_resting_heart_rate, 1), 1)::DOUBLE AS rhr_delta_bpm,
    round_even(body_battery_end, 1)::DOUBLE AS body_battery, round_even(b_body_battery_end, 1) AS body_battery_7d_avg,
    round_even(sleep_score, 1)::DOUBLE AS sleep_score, round_even(b_sleep_score, 1) AS sleep_score_7d_avg,
    round_even(round_even(sleep_score, 1) - round_even(b_sleep_score, 1), 1)::DOUBLE AS sleep_delta
  FROM snap_rows WHERE rk = 1)"""

READINESS_SNAPSHOT = f"""
WITH {_DAILY_DOCS}, {_trend(8)}, {_SNAPSHOT}
SELECT * FROM readiness
"""

READINESS_DELTAS = f"""
WITH {_DAILY_DOCS}, {_trend(30)},
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY date DESC) AS rk,
  {", ".join(f"avg({c}) OVER (PARTITION BY athlete_id ORDER BY date DESC ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS m_{c}"
             for c in ("hrv_last_night_avg", "resting_heart_rate", "body_battery_end", "sleep_score"))}
  FROM trend)
SELECT athlete_id, date AS latest_date,
  CAST(hrv_last_night_avg AS BIGINT) AS hrv_ms, round_even(hrv_last_night_avg - m_hrv_last_night_avg, 1) AS hrv_delta_ms,
  CAST(resting_heart_rate AS BIGINT) AS rhr_bpm, round_even(resting_heart_rate - m_resting_heart_rate, 1) AS rhr_delta_bpm,
  CAST(body_battery_end AS BIGINT) AS body_battery, round_even(body_battery_end - m_body_battery_end, 1) AS body_battery_delta,
  CAST(sleep_score AS BIGINT) AS sleep_score, round_even(sleep_score - m_sleep_score, 1) AS sleep_delta, hrv_status,
  CASE WHEN hrv_status IS NULL OR hrv_status = '' THEN NULL WHEN upper(hrv_status) = 'BALANCED' THEN 'green'
       WHEN upper(hrv_status) = 'UNBALANCED' THEN 'orange' WHEN upper(hrv_status) IN ('LOW', 'POOR') THEN 'red'
       ELSE 'gray' END AS hrv_status_color
FROM r WHERE rk = 1
"""

HYDRATION_TREND = f"""
WITH d AS {_one_per_day(FLATTEN_HYDRATION)},
k AS (SELECT *, CASE WHEN goal_ml IS NULL OR goal_ml = 0 THEN NULL ELSE round(100.0 * intake_ml / goal_ml, 1) END AS pct
      FROM d WHERE date BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF} AND intake_ml IS NOT NULL)
SELECT athlete_id, date, round(intake_ml, 0) AS intake_ml, round(goal_ml, 0) AS goal_ml, sweat_loss_ml, pct AS pct_of_goal,
       CASE WHEN pct >= 80 THEN 'green' WHEN pct >= 50 THEN 'orange' ELSE 'red' END AS status
FROM k
"""

_WEIGHT_ENTRIES = f"""
{_WEIGHT_FLAT},
entries AS (SELECT athlete_id, date, weight_kg FROM weight_flat
            WHERE date BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF} AND weight_kg IS NOT NULL)"""

WEIGHT_SNAPSHOT = f"""
WITH {_WEIGHT_ENTRIES},
l AS (SELECT athlete_id, list({{'date': date, 'weight_kg': weight_kg}} ORDER BY date, weight_kg) AS entries FROM entries GROUP BY athlete_id)
SELECT athlete_id, entries[-1].date AS latest_date, entries[-1].weight_kg AS latest_kg,
       CASE WHEN len(entries) > 1 THEN round_even(entries[-1].weight_kg - entries[1].weight_kg, 2) END AS delta_kg, entries
FROM l
"""

WEIGHT_TRENDLINE = f"""
WITH {_WEIGHT_ENTRIES},
x AS (SELECT *, CAST(date - min(date) OVER (PARTITION BY athlete_id) AS DOUBLE) AS x, count(*) OVER (PARTITION BY athlete_id) AS n FROM entries),
fit AS (SELECT athlete_id, CASE WHEN var_pop(x) > 0 THEN regr_slope(weight_kg, x) END AS slope_kg_per_day,
               CASE WHEN var_pop(x) > 0 THEN regr_intercept(weight_kg, x) END AS intercept_kg
        FROM x WHERE n >= 2 GROUP BY athlete_id)
SELECT x.athlete_id, date, weight_kg, intercept_kg + slope_kg_per_day * x AS fitted_kg, slope_kg_per_day, intercept_kg
FROM x JOIN fit ON fit.athlete_id = x.athlete_id
"""


def _corr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_samp({a}) FILTER (WHERE {both}) > 0 "
        f"AND var_samp({b}) FILTER (WHERE {both}) > 0 THEN corr({a}, {b}) FILTER (WHERE {both}) END"
    )


RECOVERY_CORRELATIONS = f"""
WITH {_DAILY_DOCS},
j AS (SELECT h.athlete_id, CAST(s.sleep_score AS DOUBLE) AS sleep, CAST(h.hrv_last_night_avg AS DOUBLE) AS hrv,
             CAST(h.resting_heart_rate AS DOUBLE) AS rhr, CAST(h.avg_stress_level AS DOUBLE) AS stress
      FROM dh h JOIN ds s ON s.athlete_id = h.athlete_id AND s.date = h.date)
SELECT athlete_id, {_corr('sleep', 'hrv')} AS corr_sleep_hrv, count(*) FILTER (WHERE sleep IS NOT NULL AND hrv IS NOT NULL) AS n_sleep_hrv,
  {_corr('sleep', 'rhr')} AS corr_sleep_rhr, count(*) FILTER (WHERE sleep IS NOT NULL AND rhr IS NOT NULL) AS n_sleep_rhr,
  {_corr('stress', 'sleep')} AS corr_stress_sleep, count(*) FILTER (WHERE stress IS NOT NULL AND sleep IS NOT NULL) AS n_stress_sleep
FROM j GROUP BY athlete_id
"""

# ---------------------------------------------------------------- athlete records, gear, catalog

VALIDATE_RECORDS = f"""
WITH so AS (SELECT DISTINCT * FROM soreness_entries),
pu AS (SELECT DISTINCT * FROM profile_updates),
v AS (
  SELECT 'soreness_entries' AS source_table, athlete_id, written_at AS record_time,
         list_sort(list_filter([CASE WHEN soreness IS NULL THEN 'soreness_missing' END,
                                CASE WHEN soreness < 1 OR soreness > 10 THEN 'soreness_out_of_range' END], lambda x: x IS NOT NULL)) AS violations
  FROM so
  UNION ALL
  SELECT 'profile_updates', athlete_id, updated_at,
         list_sort(list_filter([
           CASE WHEN source = 'user' AND len(list_filter(shoes, lambda s: s.name IS NULL OR trim(s.name) = '')) > 0 THEN 'shoe_name_missing' END,
           CASE WHEN source = 'user' AND target_race_date IS NOT NULL AND {iso_date('target_race_date')} IS NULL THEN 'race_date_invalid' END,
           CASE WHEN source = 'device' AND (lthr_bpm IS NULL OR lthr_bpm <= 0) THEN 'lthr_invalid' END], lambda x: x IS NOT NULL))
  FROM pu)
SELECT * FROM v WHERE len(violations) > 0
"""

MERGE_PROFILES = f"""
WITH {PROFILES}
SELECT * FROM profiles
"""

SHOE_WEAR = f"""
WITH {SAMPLES}, {PROFILES},
shoes AS (SELECT athlete_id, CAST(unnest(range(1, len(shoes) + 1)) AS INTEGER) AS shoe_position, unnest(shoes) AS s FROM profiles),
rd AS (SELECT athlete_id, activity_id, CAST(ts AS DATE) AS day, max(distance) AS d FROM samples
       WHERE CAST(ts AS DATE) <= {AS_OF} GROUP BY athlete_id, activity_id, CAST(ts AS DATE)),
per_run AS (SELECT sh.athlete_id, sh.shoe_position, rd.activity_id, max(rd.d) AS d
            FROM shoes sh JOIN rd ON rd.athlete_id = sh.athlete_id AND rd.day >= sh.s.start_date
            GROUP BY sh.athlete_id, sh.shoe_position, rd.activity_id),
km AS (SELECT athlete_id, shoe_position, sum(d) AS m FROM per_run GROUP BY athlete_id, shoe_position),
w AS (SELECT sh.athlete_id, sh.shoe_position, sh.s.name AS name, sh.s.start_date AS start_date, sh.s.max_km AS max_km,
             COALESCE(round_even(km.m / 1000.0, 1), 0.0) AS km_used
      FROM shoes sh LEFT JOIN km ON km.athlete_id = sh.athlete_id AND km.shoe_position = sh.shoe_position),
p AS (SELECT *, CASE WHEN max_km IS NULL OR max_km = 0 THEN 0.0 ELSE round_even(km_used / max_km * 100, 1) END AS pct_life_used,
             CASE WHEN max_km IS NULL OR max_km = 0 THEN 0.0 ELSE least(km_used / max_km, 1.0) * 100 END AS gauge_pct FROM w)
SELECT athlete_id, shoe_position, name, start_date, max_km, km_used, pct_life_used,
       CASE WHEN pct_life_used >= 90 THEN 'replace soon' WHEN pct_life_used >= 75 THEN 'monitor' ELSE 'ok' END AS status,
       gauge_pct, CASE WHEN gauge_pct < 70 THEN 'green' WHEN gauge_pct < 90 THEN 'orange' ELSE 'red' END AS gauge_color
FROM p
"""

RACE_OUTLOOK = f"""
WITH {PROFILES}, {_PREDICTIONS},
o AS (SELECT p.athlete_id, p.target_race_date, CAST(p.target_race_date - {AS_OF} AS BIGINT) AS days_to_race,
             CASE WHEN target_pace_min_per_km IS NOT NULL AND target_pace_min_per_km <> 0 THEN CAST(round_even(target_pace_min_per_km * 60, 0) AS BIGINT) END AS ps,
             CASE WHEN target_pace_min_per_km IS NOT NULL AND target_pace_min_per_km <> 0 THEN CAST(round_even(target_pace_min_per_km * 60 * 21.0975, 0) AS BIGINT) END AS target_half_sec,
             r.seconds AS predicted_half_sec
      FROM profiles p LEFT JOIN preds r ON r.athlete_id = p.athlete_id AND r.race = 'half_marathon'),
g AS (SELECT *, CASE WHEN predicted_half_sec IS NOT NULL AND predicted_half_sec <> 0 AND target_half_sec IS NOT NULL
                     THEN predicted_half_sec - target_half_sec END AS gap_sec FROM o)
SELECT athlete_id, target_race_date, days_to_race, days_to_race < 0 AS race_passed,
       CASE WHEN ps IS NOT NULL THEN printf('%d:%02d min/km', ps // 60, ps % 60) END AS target_pace_text,
       target_half_sec, predicted_half_sec, gap_sec,
       CASE WHEN gap_sec IS NOT NULL THEN (CASE WHEN gap_sec > 0 THEN '+' ELSE '-' END) || printf('%d:%02d', abs(gap_sec) // 60, abs(gap_sec) % 60) END AS gap_text
FROM g
"""

SELECT_ACTIVITIES = f"""
WITH cat AS MATERIALIZED (SELECT athlete_id, activityId, activityName, startTimeLocal, duration, listed_at,
                                 CAST(to_json(activityType) ->> 'typeKey' AS VARCHAR) AS type_key FROM activity_catalog),
picked AS (SELECT *, CAST(activityId AS VARCHAR) AS activity_id,
                  row_number() OVER (PARTITION BY athlete_id, activityId ORDER BY listed_at DESC) AS rk
           FROM cat WHERE type_key = 'running'
             AND {iso_date('substr(startTimeLocal, 1, 10)')} BETWEEN DATE '2025-12-01' AND DATE '2025-12-31')
SELECT athlete_id, activity_id, activityName AS activity_name,
       CASE WHEN regexp_full_match(startTimeLocal, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
            THEN try_cast(replace(startTimeLocal, 'T', ' ') AS TIMESTAMP) END AS start_time_local, duration
FROM picked WHERE rk = 1
"""

PENDING_ACTIVITIES = """
WITH needed AS (
  SELECT DISTINCT athlete_id, CAST(activityId AS VARCHAR) AS activity_id, unnest(CASE activityType.typeKey
      WHEN 'running' THEN ['samples', 'zones'] WHEN 'strength_training' THEN ['strength'] ELSE [] END) AS kind
  FROM activity_catalog),
loaded AS (SELECT DISTINCT athlete_id, activity_id, 'samples' AS kind FROM run_records
           UNION SELECT DISTINCT athlete_id, activity_id, 'zones' FROM hr_zone_docs
           UNION SELECT DISTINCT athlete_id, activity_id, 'strength' FROM strength_docs)
SELECT n.* FROM needed n ANTI JOIN loaded l ON l.athlete_id = n.athlete_id AND l.activity_id = n.activity_id AND l.kind = n.kind
"""

DAYS_TO_REFRESH = f"""
WITH present AS (
  SELECT DISTINCT athlete_id, kind, {file_date('file_name')} AS date FROM (
    SELECT athlete_id, 'sleep' AS kind, file_name FROM sleep_docs
    UNION ALL SELECT athlete_id, 'health', file_name FROM health_docs
    UNION ALL SELECT athlete_id, 'hydration', file_name FROM hydration_docs)),
athletes AS (SELECT DISTINCT athlete_id FROM present),
l AS (SELECT a.athlete_id, COALESCE(max(p.date), {AS_OF} - INTERVAL 1 DAY) AS l
      FROM athletes a LEFT JOIN present p ON p.athlete_id = a.athlete_id AND p.kind = 'sleep' AND p.date <= {AS_OF}
      GROUP BY a.athlete_id),
cand AS (
  SELECT athlete_id, k.kind, CAST(unnest(generate_series(CAST(k.f AS DATE), {AS_OF}, INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT athlete_id, unnest([{{'kind': 'sleep', 'f': CAST(l AS DATE)}}, {{'kind': 'health', 'f': CAST(l AS DATE)}},
                                   {{'kind': 'hydration', 'f': CAST(least(l, {AS_OF} - INTERVAL 7 DAY) AS DATE)}}]) AS k FROM l))
SELECT c.athlete_id, c.kind, c.date,
       CASE WHEN p.date IS NULL THEN 'missing' ELSE 'refresh' END AS reason
FROM cand c LEFT JOIN present p ON p.athlete_id = c.athlete_id AND p.kind = c.kind AND p.date = c.date
WHERE p.date IS NULL
   OR (c.kind IN ('sleep', 'health') AND c.date >= {AS_OF} - INTERVAL 1 DAY)
   OR (c.kind = 'hydration' AND c.date >= {AS_OF} - INTERVAL 7 DAY)
"""

READ_BRONZE = f"""
WITH l AS (
  SELECT DISTINCT kind, athlete_id, file, landed_at FROM (
    SELECT 'run' AS kind, athlete_id, source_file AS file, landed_at FROM run_records
    UNION ALL SELECT 'sleep', athlete_id, file_name, landed_at FROM sleep_docs
    UNION ALL SELECT 'health', athlete_id, file_name, landed_at FROM health_docs
    UNION ALL SELECT 'hydration', athlete_id, file_name, landed_at FROM hydration_docs
    UNION ALL SELECT 'weight', athlete_id, file_name, landed_at FROM weight_docs
    UNION ALL SELECT 'hr_zones', athlete_id, file_name, landed_at FROM hr_zone_docs
    UNION ALL SELECT 'strength', athlete_id, file_name, landed_at FROM strength_docs
    UNION ALL SELECT 'plan', athlete_id, file_name, landed_at FROM plan_docs
    UNION ALL SELECT 'race_predictions', athlete_id, file_name, landed_at FROM race_prediction_docs))
SELECT kind, athlete_id, count(DISTINCT file) AS files, count(*) AS landings, min({file_date('file')}) AS first_file_date,
       max({file_date('file')}) AS last_file_date, max(landed_at) AS last_landed_at
FROM l GROUP BY kind, athlete_id
"""

LOAD_SAMPLES = f"""
WITH {SAMPLES}
SELECT athlete_id, activity_id, ts AS "timestamp", heart_rate, cadence, {", ".join(_DOUBLES)}, source_file FROM samples
"""

TRAINING_FLAGS = f"""
WITH {SAMPLES}, {PROFILES}, {_MOVING_RUNS.format(newest='WHERE rk <= 3')}, {HR_ZONES_FLAT}, {_FORM},
{_DAILY_DOCS}, {_trend(8)}, {_SNAPSHOT}, {_SORENESS}, {_PLANNED},
{_load_inputs(_WINDOW_42)}, {_TSS}, {_DAILY}, {_CURVE},
status AS (SELECT athlete_id, CASE WHEN ctl <> 0 THEN round_even(atl / ctl, 2) END AS acr_ratio FROM curve WHERE date = {AS_OF}),
newest_run AS (SELECT athlete_id, activity_id FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY run_date DESC, activity_id DESC) AS rk_new FROM bio) WHERE rk_new = 1),
latest AS (SELECT f.* FROM form f JOIN newest_run n ON n.athlete_id = f.athlete_id AND n.activity_id = f.activity_id),
long_today AS (SELECT DISTINCT athlete_id FROM workouts WHERE date = {AS_OF} AND duration_min > 60),
everyone AS (SELECT athlete_id FROM health_docs UNION SELECT athlete_id FROM run_records
             UNION SELECT athlete_id FROM plan_docs UNION SELECT athlete_id FROM soreness_entries)
SELECT e.athlete_id,
  COALESCE(r.hrv_delta_ms < -10, FALSE) OR COALESCE(r.rhr_delta_bpm > 5, FALSE) OR COALESCE(r.body_battery < 40, FALSE) AS rest,
  COALESCE(r.hrv_ms < r.hrv_7d_avg_ms, FALSE) OR COALESCE(r.body_battery < 40, FALSE) OR COALESCE(so.soreness > 5, FALSE) AS cancel_intensity,
  COALESCE(l.gct_drift_ms > 15, FALSE) OR COALESCE(l.cadence_drift_spm < -5, FALSE) AS drills,
  lt.athlete_id IS NOT NULL AS carbs,
  COALESCE(st.acr_ratio > 1.5, FALSE) AS recovery_nutrition
FROM everyone e
LEFT JOIN readiness r ON r.athlete_id = e.athlete_id
LEFT JOIN soreness so ON so.athlete_id = e.athlete_id AND so.date = {AS_OF}
LEFT JOIN latest l ON l.athlete_id = e.athlete_id
LEFT JOIN long_today lt ON lt.athlete_id = e.athlete_id
LEFT JOIN status st ON st.athlete_id = e.athlete_id
"""

def _count(table: str, statement: str, dated: bool = False) -> str:
    where = " WHERE date IS NOT NULL" if dated else ""
    return f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS \"rows\" FROM ({statement}){where}"


# Rows written per silver table; daily rows without a date are quarantined instead.
SILVER_ROW_COUNTS = "\nUNION ALL\n".join(
    [
        _count("samples", LOAD_SAMPLES),
        _count("sleep", FLATTEN_SLEEP, dated=True),
        _count("health", FLATTEN_HEALTH, dated=True),
        _count("hydration", FLATTEN_HYDRATION, dated=True),
        _count("weight", FLATTEN_WEIGHT, dated=True),
        _count("hr_zones", FLATTEN_HR_ZONES),
        _count("strength_sessions", FLATTEN_STRENGTH_SESSIONS),
        _count("strength_sets", FLATTEN_STRENGTH_SETS),
        _count("planned_workouts", PLANNED_WORKOUTS),
        _count("race_predictions", RACE_PREDICTIONS),
    ]
)

REFERENCE_SQL: dict[str, str] = {
    "read_bronze": READ_BRONZE,
    "flatten_sleep": FLATTEN_SLEEP,
    "flatten_health": FLATTEN_HEALTH,
    "flatten_hydration": FLATTEN_HYDRATION,
    "flatten_weight": FLATTEN_WEIGHT,
    "flatten_hr_zones": FLATTEN_HR_ZONES,
    "flatten_strength_sessions": FLATTEN_STRENGTH_SESSIONS,
    "flatten_strength_sets": FLATTEN_STRENGTH_SETS,
    "latest_snapshot": LATEST_SNAPSHOT,
    "active_plan": ACTIVE_PLAN,
    "run_load_inputs": RUN_LOAD_INPUTS,
    "run_tss": RUN_TSS,
    "daily_load": DAILY_LOAD,
    "load_curve": LOAD_CURVE,
    "load_curve_full_history": LOAD_CURVE_FULL_HISTORY,
    "load_status": LOAD_STATUS,
    "efficiency_trend": EFFICIENCY_TREND,
    "efficiency_shift": EFFICIENCY_SHIFT,
    "intensity_balance": INTENSITY_BALANCE,
    "health_trend": HEALTH_TREND,
    "daily_readiness": DAILY_READINESS,
    "readiness_snapshot": READINESS_SNAPSHOT,
    "readiness_deltas": READINESS_DELTAS,
    "weight_snapshot": WEIGHT_SNAPSHOT,
    "weight_trendline": WEIGHT_TRENDLINE,
    "strength_summary": STRENGTH_SUMMARY,
    "shoe_wear": SHOE_WEAR,
    "race_outlook": RACE_OUTLOOK,
    "time_of_day_performance": TIME_OF_DAY_PERFORMANCE,
    "recovery_correlations": RECOVERY_CORRELATIONS,
    "planned_workouts": PLANNED_WORKOUTS,
    "race_predictions": RACE_PREDICTIONS,
    "select_activities": SELECT_ACTIVITIES,
    "hydration_trend": HYDRATION_TREND,
    "validate_records": VALIDATE_RECORDS,
    "upsert_daily_inputs": UPSERT_DAILY_INPUTS,
    "merge_profiles": MERGE_PROFILES,
    "grade_biomechanics": GRADE_BIOMECHANICS,
    "run_summary": RUN_SUMMARY,
    "recent_runs": RECENT_RUNS,
    "zone_distribution": ZONE_DISTRIBUTION,
    "hr_profile": HR_PROFILE,
    "km_since": KM_SINCE,
    "run_biomechanics": RUN_BIOMECHANICS,
    "run_form_snapshot": RUN_FORM_SNAPSHOT,
    "weekly_intensity_samples": WEEKLY_INTENSITY_SAMPLES,
    "weekly_intensity_device": WEEKLY_INTENSITY_DEVICE,
    "weekly_intensity": WEEKLY_INTENSITY,
    "load_samples": LOAD_SAMPLES,
    "training_flags": TRAINING_FLAGS,
    "full_rebuild": SILVER_ROW_COUNTS,
    "incremental_sync": SILVER_ROW_COUNTS,
    "stream_run_ingest": LOAD_SAMPLES,
}
