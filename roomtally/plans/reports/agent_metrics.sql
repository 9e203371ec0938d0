-- The means are rounded from exact sums, so that ties go away from zero.
SELECT month(ended_at)::INTEGER AS month,
       round(10 * sum(first_response_sec) / count(first_response_sec)) / 10
           AS avg_FirstAgentFirstResponseTime_sec,
       round(10 * sum(total_response_sec) / count(total_response_sec)) / 10
           AS avg_TotalAgentResponseTime_sec,
       round(10 * sum(average_response_sec) / count(average_response_sec)) / 10
           AS AverageAgentResponseTime_sec
FROM {{typed_rooms}}
WHERE roomstatus = 'RESOLVED' AND closer = 'agent'
GROUP BY 1
