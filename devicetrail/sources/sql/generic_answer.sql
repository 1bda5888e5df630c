{
    outcome: 'generic',
    lookup_error: NULL::VARCHAR,
    caps: MAP {
        'device_id': 'generic', 'complete_device_name': '', 'brand_name': '', 'model_name': '',
        'form_factor': '', 'device_os': '', 'device_os_version': '', 'is_smartphone': 'false',
        'is_mobile': 'false', 'is_phone': 'false', 'is_tablet': 'false', 'is_robot': 'false'
    }
}
