"""The shop's standard metrics as SQL expressions, defined once to keep all reports consistent."""

# Guests have no positive user id, and the lowest ids are staff test accounts.
SIGNED_IN = "user_id > 0"
NOT_STAFF = "user_id > 7"

ACTIONS = {"actions": "count(*)"}
PAY_ACTIONS = {"pay_actions": "count_if(event_type = 'pay')"}

VISITORS = {"visitors": f"IF({SIGNED_IN}, user_id, NULL)"}
BUYERS = {"buyers": f"IF({SIGNED_IN} AND event_type = 'pay', user_id, NULL)"}
