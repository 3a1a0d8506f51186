"""Business reports and views. Each takes a session and a source of tables, and stores nothing.

Reports reduce tickets to one row per join key before they join, wherever the question allows.
That shrinks the shuffle and makes a trip or account with very many tickets harmless. The other
joins from tickets and trips go through :mod:`coachyard.operators.joins`, which salts hot keys.
"""
