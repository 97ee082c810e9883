-- Ticket priorities outside the accepted list.
SELECT priority AS value, count(*) AS n FROM support_tickets WHERE priority IS NOT NULL AND priority NOT IN ('Low', 'Medium', 'High', 'Urgent') GROUP BY priority
