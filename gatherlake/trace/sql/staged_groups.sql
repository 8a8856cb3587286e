{{dim_groups}}
