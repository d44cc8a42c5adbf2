"""SQL predicates for feed values, and match scoring rules. String matching is exact, and null matches no value."""

# A pass or carry is progressive if it gains at least 10 yards towards the goal.
PROGRESSIVE_METRES = 9.14

IS_PASS = "event_category = 'passes'"
IS_DEFENSIVE = "event_category = 'defensive'"
IS_CROSS = "event_action_type = 'cross'"
IS_CARRY = "event_action_type = 'ball-carry'"
IS_DRIBBLE = "event_action_type = 'dribble'"
IS_RECOVERY = "event_action_type = 'ball-recovery'"
IS_INTERCEPTION = "event_action_type = 'interception'"
IS_TACKLE = "event_action_type = 'tackle'"
IS_CLEARANCE = "event_action_type = 'clearance'"
IS_BLOCK = "event_action_type = 'block'"
IS_PROGRESSIVE = f"progression_x_m >= {PROGRESSIVE_METRES}D"
SUCCEEDED = "outcome IS TRUE"
FAILED = "outcome IS NOT TRUE"

# A move is a pass or a carry. Carries count as completed regardless of their outcome.
IS_MOVE = f"({IS_PASS} OR {IS_CARRY})"
IS_COMPLETED_MOVE = f"({IS_PASS} AND {SUCCEEDED} OR {IS_CARRY})"

IS_GOAL = "shot_type = 'goal'"
IS_UNBLOCKED = "shot_type != 'block'"
IS_OWN_GOAL = "(goal_type <=> 'own')"
# A raw shot row counts as an attempt unless it is an own goal or a placeholder (null id).
IS_ATTEMPT = f"(id IS NOT NULL AND NOT {IS_OWN_GOAL})"

HAS_ENDED = "(status <=> 'Ended')"

GOALKEEPER = "G"
ALL_POSITIONS = "TOTAL"


def match_result(goals_for: str, goals_against: str) -> str:
    """Return the match result as 'W', 'L' or 'D'. A null score counts as a draw."""
    return f"CASE sign({goals_for} - {goals_against}) WHEN 1 THEN 'W' WHEN -1 THEN 'L' ELSE 'D' END"


def league_points(result: str) -> str:
    """Return the league points for a result: 3 for a win, 1 for a draw and 0 otherwise."""
    return f"CASE {result} WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END"
