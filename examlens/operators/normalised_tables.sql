-- The normalised exam tables in plain SQL (DuckDB dialect), as common table
-- expressions over the landed tables exports, export_rows and cutoffs.
-- Queries append their own final SELECT; tests compare them with the Spark jobs.
hdr AS (
    SELECT e.export_id, r.i::INTEGER AS pos, e.header[r.i] AS name
    FROM exports e, range(1, len(e.header) + 1) r(i)
),
naam AS (
    SELECT export_id, pos,
           regexp_extract(name, '(?s)^Naam \[(.*)\]', 1) AS question_id,
           row_number() OVER (PARTITION BY export_id ORDER BY pos)::INTEGER AS question_pos
    FROM hdr
    WHERE regexp_matches(name, '(?s)^Naam \[.*\]')
),
required AS (
    SELECT e.export_id, s.name
    FROM exports e, unnest(['Referentie', 'Voornaam', 'Achternaam', 'Geslacht', 'Sleutelcode',
                            'Daadwerkelijke markering', 'Totaalscore', 'Cijfer', 'Toetsformulier',
                            'Toets', 'Centrum', 'Onderwerp']) s(name)
    UNION ALL
    SELECT q.export_id, a.attr || ' [' || q.question_id || ']'
    FROM naam q, unnest(['Totaalscore', 'Sleutel', 'Itemtype', 'Scoretype', 'Daadwerkelijke markering',
                         'Reactie', 'Weergavetijd', 'Gepresenteerde volgorde', 'Nagekeken']) a(attr)
),
missing AS (
    SELECT DISTINCT r.export_id, r.name
    FROM required r
    WHERE NOT EXISTS (SELECT 1 FROM hdr h WHERE h.export_id = r.export_id AND h.name = r.name)
),
repeated AS (
    SELECT export_id, name FROM hdr GROUP BY export_id, name HAVING count(*) > 1
),
valid AS (
    SELECT e.export_id, e.path, e.received_at, e.header
    FROM exports e
    WHERE e.export_id NOT IN (SELECT export_id FROM missing)
      AND e.export_id NOT IN (SELECT export_id FROM repeated)
),
drows AS (
    SELECT DISTINCT ON (export_id, row_no) export_id, row_no, cells FROM export_rows
),
spos AS (
    SELECT h.export_id,
           max(pos) FILTER (WHERE name = 'Referentie') AS p_ref,
           max(pos) FILTER (WHERE name = 'Voornaam') AS p_first,
           max(pos) FILTER (WHERE name = 'Achternaam') AS p_last,
           max(pos) FILTER (WHERE name = 'Geslacht') AS p_gender,
           max(pos) FILTER (WHERE name = 'Sleutelcode') AS p_keycode,
           max(pos) FILTER (WHERE name = 'Daadwerkelijke markering') AS p_points,
           max(pos) FILTER (WHERE name = 'Totaalscore') AS p_max,
           max(pos) FILTER (WHERE name = 'Cijfer') AS p_result,
           max(pos) FILTER (WHERE name = 'Toetsformulier') AS p_form,
           max(pos) FILTER (WHERE name = 'Toets') AS p_test,
           max(pos) FILTER (WHERE name = 'Centrum') AS p_centre,
           max(pos) FILTER (WHERE name = 'Onderwerp') AS p_subject
    FROM hdr h JOIN valid v ON v.export_id = h.export_id
    GROUP BY h.export_id
),
sits AS (
    SELECT r.export_id, r.row_no, r.cells,
           trim(coalesce(r.cells[p.p_ref], '')) AS student_raw,
           coalesce(r.cells[p.p_first], '') AS first_name,
           coalesce(r.cells[p.p_last], '') AS last_name,
           coalesce(r.cells[p.p_gender], '') AS gender,
           coalesce(r.cells[p.p_keycode], '') AS keycode,
           coalesce(r.cells[p.p_points], '') AS points_raw,
           coalesce(r.cells[p.p_max], '') AS max_raw,
           coalesce(r.cells[p.p_result], '') AS result,
           coalesce(r.cells[p.p_form], '') AS form,
           coalesce(r.cells[p.p_test], '') AS test,
           coalesce(r.cells[p.p_centre], '') AS centre,
           coalesce(r.cells[p.p_subject], '') AS subject
    FROM drows r JOIN spos p ON p.export_id = r.export_id
),
sittings AS (
    SELECT *,
           CASE WHEN regexp_full_match(student_raw, '[0-9]+')
                THEN coalesce(nullif(ltrim(student_raw, '0'), ''), '0') ELSE student_raw END AS student_id
    FROM sits
),
students AS (
    SELECT export_id, student_id,
           arg_max(first_name, row_no) AS first_name,
           arg_max(last_name, row_no) AS last_name,
           arg_max(gender, row_no) AS gender,
           arg_max(keycode, row_no) AS keycode,
           CASE WHEN regexp_full_match(trim(arg_max(points_raw, row_no)), '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
                THEN replace(trim(arg_max(points_raw, row_no)), ',', '.')::DOUBLE END AS points,
           CASE WHEN regexp_full_match(trim(arg_max(max_raw, row_no)), '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
                THEN replace(trim(arg_max(max_raw, row_no)), ',', '.')::DOUBLE END AS max_points,
           arg_max(result, row_no) AS result,
           arg_max(form, row_no) AS form,
           max(row_no) AS last_row_no,
           count(*) AS n_rows
    FROM sittings
    GROUP BY export_id, student_id
),
forms AS (
    SELECT export_id, form,
           arg_max(test, row_no) AS test,
           arg_max(centre, row_no) AS centre,
           arg_max(subject, row_no) AS subject,
           CASE WHEN regexp_full_match(trim(arg_max(max_raw, row_no)), '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
                THEN replace(trim(arg_max(max_raw, row_no)), ',', '.')::DOUBLE END AS max_points,
           max(row_no) AS last_row_no
    FROM sittings
    GROUP BY export_id, form
),
hq AS (
    SELECT export_id, pos,
           regexp_extract(name, '(?s)^(Totaalscore|Sleutel|Itemtype|Scoretype|LO|Unit|Trefwoorden|Daadwerkelijke markering|Reactie|Weergavetijd|Gepresenteerde volgorde|Nagekeken) \[(.*)\]$', 1) AS attr,
           regexp_extract(name, '(?s)^(Totaalscore|Sleutel|Itemtype|Scoretype|LO|Unit|Trefwoorden|Daadwerkelijke markering|Reactie|Weergavetijd|Gepresenteerde volgorde|Nagekeken) \[(.*)\]$', 2) AS question_id
    FROM hdr
    WHERE regexp_matches(name, '(?s)^(Totaalscore|Sleutel|Itemtype|Scoretype|LO|Unit|Trefwoorden|Daadwerkelijke markering|Reactie|Weergavetijd|Gepresenteerde volgorde|Nagekeken) \[(.*)\]$')
),
qlayout AS (
    SELECT n.export_id, n.question_id, n.question_pos, n.pos AS p_name,
           max(h.pos) FILTER (WHERE h.attr = 'Totaalscore') AS p_max,
           max(h.pos) FILTER (WHERE h.attr = 'Sleutel') AS p_key,
           max(h.pos) FILTER (WHERE h.attr = 'Itemtype') AS p_item_type,
           max(h.pos) FILTER (WHERE h.attr = 'Scoretype') AS p_score_type,
           max(h.pos) FILTER (WHERE h.attr = 'LO') AS p_goal,
           max(h.pos) FILTER (WHERE h.attr = 'Unit') AS p_unit,
           max(h.pos) FILTER (WHERE h.attr = 'Trefwoorden') AS p_keywords,
           max(h.pos) FILTER (WHERE h.attr = 'Daadwerkelijke markering') AS p_points,
           max(h.pos) FILTER (WHERE h.attr = 'Reactie') AS p_response,
           max(h.pos) FILTER (WHERE h.attr = 'Weergavetijd') AS p_display,
           max(h.pos) FILTER (WHERE h.attr = 'Gepresenteerde volgorde') AS p_order,
           max(h.pos) FILTER (WHERE h.attr = 'Nagekeken') AS p_graded
    FROM naam n
    JOIN valid v ON v.export_id = n.export_id
    LEFT JOIN hq h ON h.export_id = n.export_id AND h.question_id = n.question_id
    GROUP BY n.export_id, n.question_id, n.question_pos, n.pos
),
qsource AS (
    SELECT export_id, arg_max(cells, row_no) AS cells
    FROM sittings
    WHERE result IS DISTINCT FROM 'Ongeldig'
    GROUP BY export_id
),
questions AS (
    SELECT q.export_id, q.question_id, q.question_pos,
           coalesce(s.cells[q.p_name], '') AS name,
           coalesce(s.cells[q.p_max], '') AS max_raw,
           CASE WHEN regexp_full_match(trim(coalesce(s.cells[q.p_max], '')), '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
                THEN replace(trim(s.cells[q.p_max]), ',', '.')::DOUBLE END AS max_points,
           coalesce(s.cells[q.p_key], '') AS answer_key,
           coalesce(s.cells[q.p_item_type], '') AS item_type,
           coalesce(s.cells[q.p_score_type], '') AS score_type,
           CASE WHEN q.p_goal IS NOT NULL THEN coalesce(s.cells[q.p_goal], '') END AS learning_goal,
           CASE WHEN q.p_unit IS NOT NULL THEN coalesce(s.cells[q.p_unit], '') END AS unit,
           CASE WHEN q.p_keywords IS NOT NULL THEN coalesce(s.cells[q.p_keywords], '') END AS keywords
    FROM qlayout q JOIN qsource s ON s.export_id = q.export_id
),
answers AS (
    SELECT s.export_id, s.row_no, q.question_id, q.question_pos, s.student_id,
           coalesce(s.cells[q.p_points], '') AS points_raw,
           CASE WHEN regexp_full_match(trim(coalesce(s.cells[q.p_points], '')), '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
                THEN replace(trim(s.cells[q.p_points]), ',', '.')::DOUBLE END AS points,
           coalesce(s.cells[q.p_response], '') AS response,
           CASE WHEN regexp_full_match(trim(coalesce(s.cells[q.p_display], '')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(s.cells[q.p_display]) AS BIGINT) END AS display_time,
           CASE WHEN regexp_full_match(trim(coalesce(s.cells[q.p_order], '')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(s.cells[q.p_order]) AS INTEGER) END AS presented_order,
           coalesce(s.cells[q.p_graded], '') = 'Ja' AS graded
    FROM sittings s JOIN qlayout q ON q.export_id = s.export_id
),
graded AS (
    SELECT a.export_id, a.row_no, a.question_id, a.question_pos, a.student_id, a.points, a.points_raw,
           a.response, q.name, q.max_points, q.max_raw, q.answer_key, q.item_type, q.unit, q.learning_goal
    FROM answers a JOIN questions q ON q.export_id = a.export_id AND q.question_id = a.question_id
    WHERE a.graded
),
accepted_cutoffs AS (
    SELECT export_id, cutoff_pct FROM cutoffs WHERE cutoff_pct > 0 AND cutoff_pct < 100
),
graded_students AS (
    SELECT s.export_id, s.student_id, s.first_name, s.last_name, s.points, s.max_points, s.form,
           row_number() OVER (PARTITION BY s.export_id ORDER BY s.first_name, s.last_name, s.student_id)::INTEGER
               AS name_position
    FROM students s
    WHERE EXISTS (SELECT 1 FROM graded g WHERE g.export_id = s.export_id AND g.student_id = s.student_id)
),
student_scores AS (
    SELECT export_id, student_id, first_name, last_name, points, max_points, form,
           CASE WHEN max_points <> 0 THEN 100.0 * points / max_points END AS pct,
           row_number() OVER (PARTITION BY export_id ORDER BY points DESC NULLS LAST, student_id)::INTEGER
               AS position
    FROM graded_students
),
student_grades AS (
    SELECT s.*, c.cutoff_pct,
           CASE WHEN s.points IS NULL OR s.max_points IS NULL THEN NULL
                WHEN s.points < 0 THEN 1.0
                WHEN s.points > s.max_points THEN 10.0
                WHEN s.points < (c.cutoff_pct / 100.0) * s.max_points
                    THEN 1.0 + 4.5 * s.points / ((c.cutoff_pct / 100.0) * s.max_points)
                WHEN (1.0 - c.cutoff_pct / 100.0) * s.max_points = 0 THEN NULL
                ELSE 10.0 - 4.5 * (s.max_points - s.points) / ((1.0 - c.cutoff_pct / 100.0) * s.max_points)
           END AS grade
    FROM student_scores s JOIN accepted_cutoffs c ON c.export_id = s.export_id
)
