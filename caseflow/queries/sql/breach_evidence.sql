-- Every antecedent of a ticket, and whether the ticket was breached.
-- uses: ticket_antecedents
SELECT *, 'Outcome: SLA Breached' AS consequent, outcome = consequent AS hit FROM ticket_antecedents
