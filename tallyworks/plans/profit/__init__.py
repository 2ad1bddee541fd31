"""Daily profit per product and country, from monthly profit sheets and raw sales."""
