WITH earlier AS ({{first_groups}}), batch AS ({{later_groups}})
{{group_merge}}
