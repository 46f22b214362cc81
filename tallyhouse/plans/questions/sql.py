"""Independent DuckDB SQL reference queries for the question-bank jobs."""

_WHITE_SPACE = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_PLACEMENTS_CTE = """
placed AS (
    SELECT * FROM (SELECT *, unnest(placements, recursive := true) FROM question_bank)
    WHERE session_name IS NOT NULL)"""


def json_of_type(expr: str, json_type: str) -> str:
    """Return SQL that casts ``expr`` to JSON, yielding NULL if it is invalid or not of the given type."""
    return f"if(json_type(TRY_CAST({expr} AS JSON)) = '{json_type}', TRY_CAST({expr} AS JSON), NULL)"


def string_field(json_expr: str, field: str) -> str:
    """Return SQL that extracts a field from a JSON object, yielding NULL if it is not a string."""
    return f"if(json_type({json_expr}, '$.{field}') = 'VARCHAR', {json_expr} ->> '$.{field}', NULL)"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace from ``expr``."""
    return f"trim({expr}, {_WHITE_SPACE})"


def _parse_json_list(column: str) -> str:
    return f"coalesce({json_of_type(column, 'ARRAY')} ->> '$[*]', [])"


QUESTION_SEARCH = f"""
SELECT question_id, (row_number() OVER (ORDER BY created_at DESC, question_id DESC))::INT AS result_no, topic,
       age_group, question_type, question_text, {_parse_json_list("discussion_points")} AS discussion_points,
       {_parse_json_list("follow_up_questions")} AS follow_up_questions
FROM question_bank
WHERE is_active = 1 AND difficulty = 'medium' AND (question_text ILIKE '%luck%' OR tag_list ILIKE '%luck%')
QUALIFY result_no <= 500"""

QUESTION_BANK_STATS = """
SELECT dimension, member, count(*) FILTER (is_active = 1) AS questions,
       count(*) FILTER (is_active = 1 AND is_favourite = 1) AS favourites
FROM (
    SELECT NULL AS question_id, 'total' AS dimension, 'all' AS member
    UNION SELECT question_id, 'total', 'all' FROM question_bank
    UNION SELECT question_id, dimension, member
    FROM question_bank UNPIVOT (member FOR dimension IN (topic, age_group, difficulty, question_type))
    UNION SELECT * FROM (
        SELECT question_id, 'tag', lower(trim(unnest(string_split(tag_list, ',')), ' ')) AS tag FROM question_bank)
    WHERE tag <> '')
LEFT JOIN question_bank USING (question_id) GROUP BY 1, 2"""

QUESTION_DUPLICATE_CLEANUP = """
SELECT question_id, normal_text, count(*) OVER (PARTITION BY normal_text) AS group_size,
       row_number() OVER w AS member_no, first_value(question_id) OVER w AS kept_id, member_no > 1 AS is_deleted
FROM (SELECT *, lower(trim(question_text, ' ')) AS normal_text FROM question_bank) WHERE is_active = 1
WINDOW w AS (PARTITION BY normal_text ORDER BY created_at NULLS FIRST, question_id) QUALIFY group_size > 1"""

QUESTION_UPLOAD_IMPORT = f"""
WITH uploads AS (
    SELECT payload_id, {json_of_type("body", "ARRAY")} -> '$[*]' AS items FROM raw_payloads
    WHERE payload_kind = 'question_upload'),
checked AS (
    SELECT payload_id, item_no, lower({strip_whitespace(string_field("item", "question_text"))}) AS text,
           if(json_type(item) = 'OBJECT', concat_ws(',',
               if(text <> '', NULL, 'question_text'),
               if({string_field("item", "topic")} IN (SELECT topic FROM question_bank), NULL, 'topic'),
               if({string_field("item", "age_group")} IN (SELECT age_group FROM question_bank), NULL, 'age_group'),
               if({string_field("item", "level")} IN ('simple', 'medium', 'hard'), NULL, 'level'),
               if({string_field("item", "type")} IN ('scenario', 'dilemma', 'reflection', 'debate_starter',
                                                     'creative', 'what_if', 'puzzle'), NULL, 'type')), 'item')
               AS errors
    FROM (SELECT payload_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no FROM uploads)),
known AS (SELECT lower({strip_whitespace("question_text")}) AS text, min(question_id) AS id FROM question_bank GROUP BY 1)
SELECT payload_id, item_no,
       CASE WHEN errors <> '' THEN 'invalid'
            WHEN id IS NULL AND row_number() OVER (PARTITION BY errors, text ORDER BY payload_id, item_no) = 1
            THEN 'new' ELSE 'duplicate' END AS outcome,
       errors, if(errors = '', id, NULL) AS existing_id
FROM checked LEFT JOIN known USING (text)
UNION ALL SELECT payload_id, 0, 'invalid', 'file', NULL FROM uploads WHERE items IS NULL"""

QUESTION_EDITS_APPLY = f"""
WITH RECURSIVE edits AS (
    SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY payload_id) AS n,
           edit ->> 'op' AS op, coalesce(edit ->> 'tags', '') AS tags
    FROM (SELECT *, {json_of_type("body", "OBJECT")} AS edit FROM raw_payloads WHERE payload_kind = 'bank_edit')
    WHERE op IN ('toggle_favourite', 'deactivate', 'restore', 'set_tags', 'delete')),
states AS (
    SELECT question_id, is_active, is_favourite, tag_list, 0::BIGINT AS edits_applied FROM question_bank
    UNION ALL
    SELECT s.question_id, CASE op WHEN 'deactivate' THEN 0 WHEN 'restore' THEN 1 ELSE is_active END,
           if(op = 'toggle_favourite', if(is_favourite = 1, 0, 1), is_favourite),
           if(op = 'set_tags', tags, tag_list), n
    FROM states s JOIN edits e ON e.question_id = s.question_id AND n = edits_applied + 1)
SELECT * FROM states ANTI JOIN (FROM edits WHERE op = 'delete') USING (question_id)
QUALIFY edits_applied = max(edits_applied) OVER (PARTITION BY question_id)"""

SESSION_MARKDOWN_EXPORT = f"""
WITH {_PLACEMENTS_CTE},
numbered AS (
    SELECT *, {_parse_json_list("discussion_points")} AS points,
           row_number() OVER (PARTITION BY session_name ORDER BY order_index NULLS FIRST, question_id) AS n
    FROM placed)
SELECT session_name, min(session_date) AS session_date, count(*) AS question_count,
       count(*) FILTER (was_used = 1) AS used_count,
       array_to_string(['# ' || session_name, ''] || flatten(list(flatten([
           ['## Q' || n || ': ' || question_text, ''],
           if(context_text <> '', ['*' || context_text || '*', ''], []),
           if(hint_text <> '', ['**Hint:** ' || hint_text, ''], []),
           if(len(points) > 0, ['**Discussion Points:**'] || ['- ' || point FOR point IN points] || [''], []),
           if(sample_answer <> '', ['**Sample Answer (facilitator):** ' || sample_answer, ''], []),
           ['---']]) ORDER BY n)), chr(10)) AS markdown
FROM numbered GROUP BY 1"""

SESSION_CURRICULUM_APPEND = f"""
WITH {_PLACEMENTS_CTE},
proposals AS (
    SELECT question_id, topic, topic_no
    FROM (SELECT *, dense_rank() OVER (ORDER BY topic) AS topic_no FROM question_bank)
    WHERE is_active = 1
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY coalesce(len(placements), 0) DESC, question_id) <= 3),
sessions AS (
    SELECT session_name, min(week_number) AS week_number, coalesce(max(order_index), 0) AS last_index
    FROM placed GROUP BY 1)
SELECT session_name, question_id, week_number, topic,
       (last_index + row_number() OVER (PARTITION BY session_name ORDER BY question_id))::INT AS order_index
FROM sessions JOIN proposals ON topic_no IN (week_number, week_number + 1)
ANTI JOIN placed USING (session_name, question_id)"""
