-- delay_handed_on: result rows, for DuckDB over the input tables.
SELECT Reporting_Airline, count(*) AS legs, count(previous_delay) AS linked_legs,
  count(*) FILTER (previous_delay IS NOT NULL AND NOT coalesce(list_contains(previous_dests, Origin), false)) AS elsewhere_legs,
  sum(late) AS late_aircraft_minutes, coalesce(sum(least(late, previous_delay)) FILTER (previous_delay IS NOT NULL), 0) AS explained_minutes,
  coalesce(sum(least(late, previous_delay)) FILTER (previous_delay IS NOT NULL), 0) / nullif(sum(late), 0) AS explained_share
FROM (
  SELECT l.*, p.delay AS previous_delay, p.dests AS previous_dests
  FROM flown_legs l
  LEFT JOIN (
    SELECT l.Tail_Number AS tail, l.leaves AS at, max(p.leaves) AS before
    FROM (SELECT DISTINCT Tail_Number, leaves FROM flown_legs) l
    JOIN flown_legs p ON p.Tail_Number = l.Tail_Number AND p.leaves < l.leaves AND p.leaves >= l.leaves - 1440
    GROUP BY ALL
  ) b ON b.tail = l.Tail_Number AND b.at = l.leaves
  LEFT JOIN (
    SELECT Tail_Number AS tail, leaves AS at, max(late_arrival) AS delay, list(Dest) AS dests FROM flown_legs GROUP BY ALL
  ) p ON p.tail = b.tail AND p.at = b.before
)
GROUP BY Reporting_Airline
