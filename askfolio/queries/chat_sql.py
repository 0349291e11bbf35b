"""DuckDB reference SQL for the queries in :mod:`askfolio.queries.chat`."""

from askfolio.queries.shared_sql import join_strings, tokens

EVENTS = """(
    SELECT *,
        kind = 'message' AND user_message IS NOT NULL AS is_turn,
        CASE WHEN kind = 'vote' AND lower(liked) IN ('true', 'false')
            THEN lower(liked) = 'true' END AS verdict,
        count(*) FILTER (kind = 'clear') OVER (
            PARTITION BY session_id ORDER BY event_time, event_id
        ) AS conversation_no
    FROM (SELECT DISTINCT ON (event_id) * FROM chat_events)
)"""

_CONVERSATION_WINDOW = (
    "(PARTITION BY session_id, conversation_no ORDER BY event_time, event_id)"
)

_VOTES = f"""(
    SELECT *,
        last_value(CASE WHEN is_turn THEN event_id END IGNORE NULLS) OVER so_far AS latest_event_id,
        last_value(CASE WHEN is_turn THEN user_message END IGNORE NULLS) OVER so_far
            AS latest_question
    FROM {EVENTS}
    WINDOW so_far AS {_CONVERSATION_WINDOW}
    QUALIFY kind = 'vote'
)"""

FEEDBACK_ROWS = f"""
SELECT sha256(user_name || event_time::VARCHAR) AS id, event_time::DATE AS date,
    user_name AS "user", replace(latest_question, '"', '''') AS user_message,
    replace(bot_message, '"', '''') AS bot_message, verdict AS liked
FROM {_VOTES}
WHERE bot_message IS NOT NULL AND verdict IS NOT NULL AND latest_question IS NOT NULL
"""

HISTORY_PER_TURN = f"""
SELECT event_id, session_id, row_number() OVER so_far AS turn_no,
    list(struct_pack(message := user_message, answer := bot_message)) OVER so_far AS history
FROM {EVENTS}
WHERE is_turn
WINDOW so_far AS {_CONVERSATION_WINDOW}
"""

CONVERSATIONS = f"""
SELECT session_id, conversation_no, count(*) FILTER (is_turn) AS turns,
    count(*) FILTER (kind = 'vote') AS votes,
    min(event_time) FILTER (is_turn) AS started_at, max(event_time) FILTER (is_turn) AS ended_at,
    first(user_message ORDER BY event_time, event_id) FILTER (is_turn) AS first_question
FROM {EVENTS}
GROUP BY ALL
HAVING turns > 0
"""

VOTED_QUESTIONS = f"""
SELECT vote.event_id, latest_event_id, latest_question,
    coalesce(named.user_message, latest_question) AS question,
    named.event_id IS NOT NULL AND named.event_id IS DISTINCT FROM latest_event_id AS other_turn
FROM {_VOTES} vote LEFT JOIN (FROM {EVENTS} WHERE is_turn) named
    ON named.event_id = vote.voted_event_id AND named.session_id = vote.session_id
"""

DAILY_LIKES = f"""
SELECT *, likes / votes AS like_rate, sum(likes) OVER week / sum(votes) OVER week AS like_rate_7d
FROM (
    SELECT collection, event_time::DATE AS day, count(*) AS votes,
        count(*) FILTER (verdict) AS likes, count(DISTINCT user_name) AS voters
    FROM {EVENTS}
    WHERE verdict IS NOT NULL
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY collection ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""

LATEST_VOTES = f"""(
    SELECT message.event_id AS message_id, vote.user_name, count(*) AS votes,
        last(vote.verdict ORDER BY vote.event_time, vote.event_id) AS liked,
        max(vote.event_time) AS voted_at,
        message.user_message, message.bot_message, message.collection
    FROM {EVENTS} vote JOIN {EVENTS} message
        ON message.event_id = vote.voted_event_id AND message.session_id = vote.session_id
    WHERE vote.verdict IS NOT NULL AND message.kind = 'message'
    GROUP BY ALL
)"""

LIKED_ANSWERS = f"""
SELECT * FROM (
    SELECT collection, user_message AS inputs, bot_message AS ground_truth,
        sum(CASE WHEN liked THEN 1 ELSE -1 END)::BIGINT AS net_likes
    FROM {LATEST_VOTES}
    WHERE user_message != '' AND bot_message != ''
    GROUP BY ALL
)
WHERE net_likes > 0
QUALIFY 1 = row_number() OVER (PARTITION BY collection, inputs ORDER BY -net_likes, ground_truth)
"""

FREQUENT_QUESTIONS = f"""
SELECT question, count(*) AS asked
FROM (SELECT {join_strings(tokens("user_message"), " ")} AS question FROM {EVENTS} WHERE kind = 'message')
WHERE question != ''
GROUP BY question
QUALIFY asked * 500 >= sum(count(*)) OVER ()
"""
