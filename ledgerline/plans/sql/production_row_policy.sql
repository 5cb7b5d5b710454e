-- Production rows visible to the planner assigned plants P000-1 and P000-3.
SELECT * FROM production WHERE plant_id IN ('P000-1', 'P000-3')
