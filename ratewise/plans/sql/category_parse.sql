SELECT business_id, list_filter(list_transform(regexp_split_to_array(coalesce(categories, ''), ',\s*'), lambda x: lower(trim(x))), lambda x: x <> '') AS categories_arr FROM businesses
