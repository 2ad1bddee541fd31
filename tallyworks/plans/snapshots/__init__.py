"""Shop ranking snapshots, captured from sales reports that are downloaded many times a day."""
