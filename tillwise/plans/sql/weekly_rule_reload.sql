SELECT premise AS if_bought, conclusion AS then_also FROM rules
