"""Models of house prices, subscriber churn and employee attrition."""
