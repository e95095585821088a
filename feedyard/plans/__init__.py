"""Jobs: extracts, delivery-log reports, people and employee reports, request checks."""
