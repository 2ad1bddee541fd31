"""Employee attrition and the two staff surveys."""
